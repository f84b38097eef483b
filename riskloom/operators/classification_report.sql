-- Per class precision, recall, F1, support; accuracy; macro and weighted averages.
WITH c AS {{confusion_counts}},
m AS (SELECT *, tp + fp + fn + tn AS n, tp + fn AS s1, tn + fp AS s0,
  CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS p1, CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS r1, CASE WHEN tn + fn = 0 THEN 0.0 ELSE tn / (tn + fn) END AS p0, CASE WHEN tn + fp = 0 THEN 0.0 ELSE tn / (tn + fp) END AS r0 FROM c),
f AS (SELECT *, CASE WHEN p1 + r1 = 0 THEN 0.0 ELSE (2 * p1 * r1) / (p1 + r1) END AS f1_1, CASE WHEN p0 + r0 = 0 THEN 0.0 ELSE (2 * p0 * r0) / (p0 + r0) END AS f1_0 FROM m)
SELECT model_name, '0' AS row_name, p0 AS precision, r0 AS recall, f1_0 AS f1, s0 AS support FROM f
UNION ALL SELECT model_name, '1', p1, r1, f1_1, s1 FROM f
UNION ALL SELECT model_name, 'accuracy', NULL, NULL, CASE WHEN n = 0 THEN 0.0 ELSE (tp + tn) / n END, n FROM f
UNION ALL SELECT model_name, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, n FROM f
UNION ALL SELECT model_name, 'weighted avg', CASE WHEN n = 0 THEN 0.0 ELSE (p0 * s0 + p1 * s1) / n END, CASE WHEN n = 0 THEN 0.0 ELSE (r0 * s0 + r1 * s1) / n END, CASE WHEN n = 0 THEN 0.0 ELSE (f1_0 * s0 + f1_1 * s1) / n END, n FROM f
