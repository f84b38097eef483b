-- Bias-corrected skewness with median, mean, deviation and a shape label.
WITH s AS (
  SELECT "column",
    CASE WHEN count(value) < 3 THEN NULL WHEN stddev_pop(value) = 0 THEN 0.0 ELSE skewness(value) END AS skewness,
    quantile_cont(value, 0.5) AS median, avg(value) AS mean, stddev_samp(value) AS std
  FROM {{amount_value_long}} l GROUP BY "column")
SELECT "column", skewness, median, mean, std,
  CASE WHEN skewness > 1 THEN 'right-skewed' WHEN skewness < -1 THEN 'left-skewed' ELSE 'roughly normal' END AS shape
FROM s ORDER BY "column"
