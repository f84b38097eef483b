-- Mean amount, mean value and count per fraud flag.
SELECT FraudResult, CASE FraudResult WHEN 0 THEN 'Not Fraud' WHEN 1 THEN 'Fraud' END AS FraudLabel,
  avg(amt) AS AvgAmount, avg(Value) AS AvgValue, count(TransactionId) AS Count
FROM {{typed_transactions}} t WHERE FraudResult IS NOT NULL GROUP BY FraudResult ORDER BY FraudResult
