-- Confusion counts and accuracy, precision, recall, F1 of class 1, 4 places.
WITH c AS {{confusion_counts}}, r AS (SELECT *, CASE WHEN tp + fp + fn + tn = 0 THEN 0.0 ELSE (tp + tn) / (tp + fp + fn + tn) END AS acc, CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS p, CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS rc FROM c)
SELECT model_name, tp, fp, fn, tn, round_even(acc, 4) AS accuracy, round_even(p, 4) AS precision, round_even(rc, 4) AS recall,
  round_even(CASE WHEN p + rc = 0 THEN 0.0 ELSE 2 * p * rc / (p + rc) END, 4) AS f1
FROM r
