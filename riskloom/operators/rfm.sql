-- Recency, frequency and monetary value per customer against the default snapshot:
-- the latest time over all rows (customer or not) plus one day.
WITH tx AS (
  SELECT CustomerId,
    CASE WHEN isnan(Amount) THEN NULL ELSE Amount END AS amt,
    CASE WHEN regexp_full_match(TransactionStartTime, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})')
         THEN TRY_CAST(TransactionStartTime AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS ts
  FROM transactions
), snap AS (SELECT max(ts) + INTERVAL 1 DAY AS snapshot FROM tx)
SELECT CustomerId,
  CAST(floor((epoch_us(any_value(snapshot)) - epoch_us(max(ts))) / 86400000000.0) AS BIGINT) AS Recency,
  count(*) AS Frequency,
  coalesce(sum(amt) FILTER (WHERE amt > 0), 0.0) AS Monetary
FROM tx, snap WHERE CustomerId IS NOT NULL GROUP BY CustomerId
