-- Every cutoff of a model against every one of its scores.
WITH s AS (SELECT model_name, probability + 0.0 AS p, label FROM test_scores),
c AS (SELECT model_name, p AS cutoff FROM s UNION SELECT model_name, 0.5 FROM s),
n AS (SELECT c.model_name, cutoff, count(*) FILTER (WHERE p < cutoff) AS approved, count(*) FILTER (WHERE p >= cutoff) AS refused,
    count(*) FILTER (WHERE p < cutoff AND label = 1) AS approved_high_risk, count(*) FILTER (WHERE p >= cutoff AND label = 1) AS refused_high_risk
  FROM c JOIN s ON c.model_name = s.model_name GROUP BY c.model_name, cutoff)
SELECT *, approved / (approved + refused) AS approval_rate, approved_high_risk / nullif(approved, 0) AS bad_rate,
  refused_high_risk / nullif(approved_high_risk + refused_high_risk, 0)
    - (refused - refused_high_risk) / nullif(approved + refused - approved_high_risk - refused_high_risk, 0) AS separation
FROM n
