-- Fifty-bin histograms of transactions and total spend per customer, with each series' median.
WITH long AS (WITH c AS (SELECT CustomerId, CAST(count(TransactionId) AS DOUBLE) AS n, coalesce(sum(amt), 0.0) AS total
    FROM {{typed_transactions}} t WHERE CustomerId IS NOT NULL GROUP BY CustomerId)
  SELECT 'transaction_count' AS series, n AS value FROM c UNION ALL SELECT 'total_amount', total FROM c),
rng AS (
  SELECT series,
    CASE WHEN min(value) = max(value) THEN min(value) - 0.5 ELSE min(value) END AS lo,
    CASE WHEN min(value) = max(value) THEN max(value) + 0.5 ELSE max(value) END AS hi
  FROM long GROUP BY series),
binned AS (
  SELECT l.series, CAST(least(greatest(floor((l.value - r.lo) * 50 / (r.hi - r.lo)) + 1, 1), 50) AS INTEGER) AS bin,
    count(*) AS c
  FROM long l JOIN rng r USING (series) GROUP BY ALL),
grid AS (SELECT series, lo, hi, CAST(b AS INTEGER) AS bin FROM rng, range(1, 51) AS g(b))
SELECT g.series, g.bin, g.lo + (g.bin - 1) * ((g.hi - g.lo) / 50) AS lower,
  CASE WHEN g.bin = 50 THEN g.hi ELSE g.lo + g.bin * ((g.hi - g.lo) / 50) END AS upper,
  CAST(coalesce(b.c, 0) AS BIGINT) AS count, m.median
FROM grid g LEFT JOIN binned b USING (series, bin) JOIN (SELECT series, quantile_cont(value, 0.5) AS median FROM long GROUP BY series) m USING (series)
ORDER BY CASE g.series WHEN 'transaction_count' THEN 1 ELSE 2 END, g.bin
