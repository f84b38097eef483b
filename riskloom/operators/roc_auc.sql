-- Exact ROC AUC per model: share of (positive, negative) pairs ordered correctly, ties one half.
WITH s AS (SELECT model_name, probability, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label <> 1) AS neg
  FROM test_scores GROUP BY model_name, probability),
w AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY model_name ORDER BY probability ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM s)
SELECT model_name, CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (below + 0.5 * neg)) / (sum(pos) * sum(neg)) END AS roc_auc
FROM w GROUP BY model_name
