-- Count, mean, sample deviation, min, quartiles and max of Amount and Value, 2 places.
SELECT "column", count(value) AS count, round_even(avg(value), 2) AS mean, round_even(stddev_samp(value), 2) AS std,
  round_even(min(value), 2) AS min, round_even(quantile_cont(value, 0.25), 2) AS q25, round_even(quantile_cont(value, 0.5), 2) AS q50,
  round_even(quantile_cont(value, 0.75), 2) AS q75, round_even(max(value), 2) AS max
FROM {{amount_value_long}} l GROUP BY "column" ORDER BY "column"
