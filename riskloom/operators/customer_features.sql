-- The 22 behavioural features per customer, over the typed transactions.
WITH tx AS (
  SELECT *,
    CASE WHEN isnan(Amount) THEN NULL ELSE Amount END AS amt,
    CASE WHEN regexp_full_match(TransactionStartTime, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})')
         THEN TRY_CAST(TransactionStartTime AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS ts
  FROM transactions
), agg AS (
  SELECT CustomerId,
    count(TransactionId) AS TotalTransactions,
    count(DISTINCT BatchId) AS UniqueBatches,
    coalesce(sum(amt), 0.0) AS TotalAmount,
    avg(amt) AS AvgAmount,
    coalesce(stddev_samp(amt), 0.0) AS StdAmount,
    max(amt) AS MaxAmount,
    min(amt) AS MinAmount,
    quantile_cont(amt, 0.5) AS MedianAmount,
    CAST(coalesce(sum(Value), 0) AS BIGINT) AS TotalValue,
    avg(Value) AS AvgValue,
    max(Value) AS MaxValue,
    count(DISTINCT ProductId) AS UniqueProducts,
    count(DISTINCT ProductCategory) AS UniqueCategories,
    count(DISTINCT ProviderId) AS UniqueProviders,
    count(DISTINCT ChannelId) AS UniqueChannels,
    CAST(coalesce(sum(FraudResult), 0) AS BIGINT) AS FraudCount,
    count(*) FILTER (WHERE amt > 0) AS PositiveCount,
    count(*) FILTER (WHERE amt < 0) AS NegativeCount,
    CAST(floor((epoch_us(max(ts)) - epoch_us(min(ts))) / 86400000000.0) AS BIGINT) AS TenureDays
  FROM tx WHERE CustomerId IS NOT NULL GROUP BY CustomerId
)
SELECT CustomerId, TotalTransactions, UniqueBatches, TotalAmount, AvgAmount, StdAmount, MaxAmount, MinAmount,
  MedianAmount, TotalValue, AvgValue, MaxValue, UniqueProducts, UniqueCategories, UniqueProviders, UniqueChannels,
  FraudCount, PositiveCount, NegativeCount,
  CASE WHEN TotalTransactions = 0 THEN NULL ELSE FraudCount / TotalTransactions END AS FraudRate,
  CASE WHEN TotalTransactions = 0 THEN NULL ELSE PositiveCount / TotalTransactions END AS PositiveAmountRatio,
  TenureDays,
  TotalTransactions / CASE WHEN TenureDays = 0 THEN 1 ELSE TenureDays END AS TransactionVelocity
FROM agg
