-- Missing model features filled with their interpolated median.
WITH x AS {{labelled_numbers}}, m AS (SELECT quantile_cont(TotalTransactions, 0.5) AS TotalTransactions, quantile_cont(UniqueBatches, 0.5) AS UniqueBatches, quantile_cont(TotalAmount, 0.5) AS TotalAmount, quantile_cont(AvgAmount, 0.5) AS AvgAmount, quantile_cont(StdAmount, 0.5) AS StdAmount, quantile_cont(MaxAmount, 0.5) AS MaxAmount, quantile_cont(MinAmount, 0.5) AS MinAmount, quantile_cont(MedianAmount, 0.5) AS MedianAmount, quantile_cont(TotalValue, 0.5) AS TotalValue, quantile_cont(AvgValue, 0.5) AS AvgValue, quantile_cont(MaxValue, 0.5) AS MaxValue, quantile_cont(UniqueProducts, 0.5) AS UniqueProducts, quantile_cont(UniqueCategories, 0.5) AS UniqueCategories, quantile_cont(UniqueProviders, 0.5) AS UniqueProviders, quantile_cont(UniqueChannels, 0.5) AS UniqueChannels, quantile_cont(FraudCount, 0.5) AS FraudCount, quantile_cont(PositiveCount, 0.5) AS PositiveCount, quantile_cont(NegativeCount, 0.5) AS NegativeCount, quantile_cont(FraudRate, 0.5) AS FraudRate, quantile_cont(PositiveAmountRatio, 0.5) AS PositiveAmountRatio, quantile_cont(TenureDays, 0.5) AS TenureDays, quantile_cont(TransactionVelocity, 0.5) AS TransactionVelocity, quantile_cont(Recency, 0.5) AS Recency, quantile_cont(Frequency, 0.5) AS Frequency, quantile_cont(Monetary, 0.5) AS Monetary FROM x)
SELECT x.CustomerId, coalesce(x.TotalTransactions, m.TotalTransactions) AS TotalTransactions, coalesce(x.UniqueBatches, m.UniqueBatches) AS UniqueBatches, coalesce(x.TotalAmount, m.TotalAmount) AS TotalAmount, coalesce(x.AvgAmount, m.AvgAmount) AS AvgAmount, coalesce(x.StdAmount, m.StdAmount) AS StdAmount, coalesce(x.MaxAmount, m.MaxAmount) AS MaxAmount, coalesce(x.MinAmount, m.MinAmount) AS MinAmount, coalesce(x.MedianAmount, m.MedianAmount) AS MedianAmount, coalesce(x.TotalValue, m.TotalValue) AS TotalValue, coalesce(x.AvgValue, m.AvgValue) AS AvgValue, coalesce(x.MaxValue, m.MaxValue) AS MaxValue, coalesce(x.UniqueProducts, m.UniqueProducts) AS UniqueProducts, coalesce(x.UniqueCategories, m.UniqueCategories) AS UniqueCategories, coalesce(x.UniqueProviders, m.UniqueProviders) AS UniqueProviders, coalesce(x.UniqueChannels, m.UniqueChannels) AS UniqueChannels, coalesce(x.FraudCount, m.FraudCount) AS FraudCount, coalesce(x.PositiveCount, m.PositiveCount) AS PositiveCount, coalesce(x.NegativeCount, m.NegativeCount) AS NegativeCount, coalesce(x.FraudRate, m.FraudRate) AS FraudRate, coalesce(x.PositiveAmountRatio, m.PositiveAmountRatio) AS PositiveAmountRatio, coalesce(x.TenureDays, m.TenureDays) AS TenureDays, coalesce(x.TransactionVelocity, m.TransactionVelocity) AS TransactionVelocity, coalesce(x.Recency, m.Recency) AS Recency, coalesce(x.Frequency, m.Frequency) AS Frequency, coalesce(x.Monetary, m.Monetary) AS Monetary FROM x, m
