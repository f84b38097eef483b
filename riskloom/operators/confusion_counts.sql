-- Confusion counts per model; class 1 predicted when probability > 0.5.
SELECT model_name,
  count(*) FILTER (WHERE probability > 0.5 AND label = 1) AS tp, count(*) FILTER (WHERE probability > 0.5 AND label <> 1) AS fp,
  count(*) FILTER (WHERE probability <= 0.5 AND label = 1) AS fn, count(*) FILTER (WHERE probability <= 0.5 AND label <> 1) AS tn
FROM test_scores GROUP BY model_name
