-- Quartiles, whiskers (extremes inside the fences) and outliers.
SELECT f."column", f.q1, f.median, f.q3,
  min(l.value) FILTER (WHERE l.value >= f.lower) AS whisker_low,
  max(l.value) FILTER (WHERE l.value <= f.upper) AS whisker_high,
  count(*) FILTER (WHERE l.value < f.lower OR l.value > f.upper) AS outliers
FROM {{amount_value_long}} l JOIN {{amount_value_fences}} f USING ("column")
GROUP BY f."column", f.q1, f.median, f.q3 ORDER BY f."column"
