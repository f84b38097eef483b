-- The profile's per-customer activity table.
SELECT CustomerId, count(TransactionId) AS TransactionCount, coalesce(sum(amt), 0.0) AS TotalAmount, avg(amt) AS AvgAmount,
  min(ts) AS FirstTransaction, max(ts) AS LastTransaction, count(DISTINCT ProductCategory) AS UniqueProducts,
  CAST(coalesce(sum(FraudResult), 0) AS BIGINT) AS FraudCount,
  CAST(floor((epoch_us(max(ts)) - epoch_us(min(ts))) / 86400000000.0) AS BIGINT) AS TenureDays
FROM {{typed_transactions}} t WHERE CustomerId IS NOT NULL GROUP BY CustomerId
