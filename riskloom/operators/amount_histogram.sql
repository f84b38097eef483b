-- Sixty-bin histograms of amount, positive amount, log(1 + positive amount) and value.
WITH long AS (SELECT 'amount' AS series, amt AS value FROM {{typed_transactions}} t WHERE amt IS NOT NULL
  UNION ALL SELECT 'positive_amount', amt FROM {{typed_transactions}} t WHERE amt > 0
  UNION ALL SELECT 'log_positive_amount', ln(1 + amt) FROM {{typed_transactions}} t WHERE amt > 0
  UNION ALL SELECT 'value', CAST(Value AS DOUBLE) FROM transactions WHERE Value IS NOT NULL),
rng AS (
  SELECT series,
    CASE WHEN min(value) = max(value) THEN min(value) - 0.5 ELSE min(value) END AS lo,
    CASE WHEN min(value) = max(value) THEN max(value) + 0.5 ELSE max(value) END AS hi
  FROM long GROUP BY series),
binned AS (
  SELECT l.series, CAST(least(greatest(floor((l.value - r.lo) * 60 / (r.hi - r.lo)) + 1, 1), 60) AS INTEGER) AS bin,
    count(*) AS c
  FROM long l JOIN rng r USING (series) GROUP BY ALL),
grid AS (SELECT series, lo, hi, CAST(b AS INTEGER) AS bin FROM rng, range(1, 61) AS g(b))
SELECT g.series, g.bin, g.lo + (g.bin - 1) * ((g.hi - g.lo) / 60) AS lower,
  CASE WHEN g.bin = 60 THEN g.hi ELSE g.lo + g.bin * ((g.hi - g.lo) / 60) END AS upper,
  CAST(coalesce(b.c, 0) AS BIGINT) AS count
FROM grid g LEFT JOIN binned b USING (series, bin)
ORDER BY CASE g.series WHEN 'amount' THEN 1 WHEN 'positive_amount' THEN 2 WHEN 'log_positive_amount' THEN 3 ELSE 4 END, g.bin
