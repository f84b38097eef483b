-- Transactions with NaN amounts read as null (amt) and the time text parsed to UTC (ts).
SELECT *, CASE WHEN isnan(Amount) THEN NULL ELSE Amount END AS amt,
  CASE WHEN regexp_full_match(TransactionStartTime, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})') THEN TRY_CAST(TransactionStartTime AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS ts
FROM transactions
