-- Known flags, frauds and fraud rate per category as stored, riskiest first.
SELECT ProductCategory, count(FraudResult) AS Total, CAST(coalesce(sum(FraudResult), 0) AS BIGINT) AS Fraud,
  CASE WHEN count(FraudResult) = 0 THEN NULL ELSE coalesce(sum(FraudResult), 0) / count(FraudResult) END AS FraudRate
FROM transactions WHERE ProductCategory IS NOT NULL GROUP BY ProductCategory
ORDER BY FraudRate DESC NULLS LAST, ProductCategory
