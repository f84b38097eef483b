-- Balanced weight n / (2 n_label) and boosting weight (negatives / positives for label 1).
WITH c AS (SELECT is_high_risk, count(*) AS customers FROM labelled_customers WHERE is_high_risk IS NOT NULL GROUP BY 1),
t AS (SELECT sum(customers) AS n, sum(customers) FILTER (WHERE is_high_risk = 1) AS pos, sum(customers) FILTER (WHERE is_high_risk = 0) AS neg FROM c)
SELECT is_high_risk, customers, n / (2.0 * customers) AS balanced_weight,
  CASE WHEN is_high_risk = 1 THEN CAST(neg AS DOUBLE) / pos ELSE 1.0 END AS boost_weight
FROM c, t ORDER BY is_high_risk
