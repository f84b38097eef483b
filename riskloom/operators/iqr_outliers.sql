-- Fences and the count and share of values strictly outside them.
SELECT f."column", f.q1, f.q3, f.iqr, f.lower, f.upper,
  count(*) FILTER (WHERE l.value < f.lower OR l.value > f.upper) AS outliers,
  count(*) FILTER (WHERE l.value < f.lower OR l.value > f.upper) / count(*) AS share
FROM {{amount_value_long}} l JOIN {{amount_value_fences}} f USING ("column")
GROUP BY ALL ORDER BY f."column"
