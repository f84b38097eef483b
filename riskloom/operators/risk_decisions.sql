-- Decision record of each stored score.
SELECT score_id, CustomerId AS customer_id, model_name, round_even(probability, 4) AS risk_probability,
  probability >= 0.5 AS is_high_risk, CASE WHEN probability >= 0.5 THEN 'HIGH RISK' ELSE 'LOW RISK' END AS risk_label,
  model_name || '_v1' AS model_version
FROM test_scores
