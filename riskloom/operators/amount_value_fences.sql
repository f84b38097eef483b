-- Quartiles and interquartile fences of Amount and Value.
SELECT "column", q1, median, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM (
  SELECT "column", quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3
  FROM {{amount_value_long}} l GROUP BY "column")
