-- Summary statistics of Recency, Frequency and Monetary over customers, 2 places.
WITH r AS {{rfm}},
long AS (
  SELECT 'Recency' AS "column", CAST(Recency AS DOUBLE) AS value FROM r WHERE Recency IS NOT NULL
  UNION ALL SELECT 'Frequency', CAST(Frequency AS DOUBLE) FROM r
  UNION ALL SELECT 'Monetary', Monetary FROM r)
SELECT "column", count(value) AS count, round_even(avg(value), 2) AS mean, round_even(stddev_samp(value), 2) AS std,
  round_even(min(value), 2) AS min, round_even(quantile_cont(value, 0.25), 2) AS q25, round_even(quantile_cont(value, 0.5), 2) AS q50,
  round_even(quantile_cont(value, 0.75), 2) AS q75, round_even(max(value), 2) AS max
FROM long GROUP BY "column" ORDER BY CASE "column" WHEN 'Recency' THEN 1 WHEN 'Frequency' THEN 2 ELSE 3 END
