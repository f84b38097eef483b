-- (x - min) / (max - min) per model feature; a zero range reads as 1.
WITH x AS {{labelled_numbers}}, s AS (SELECT min(TotalTransactions) AS lo_TotalTransactions, max(TotalTransactions) - min(TotalTransactions) AS r_TotalTransactions, min(UniqueBatches) AS lo_UniqueBatches, max(UniqueBatches) - min(UniqueBatches) AS r_UniqueBatches, min(TotalAmount) AS lo_TotalAmount, max(TotalAmount) - min(TotalAmount) AS r_TotalAmount, min(AvgAmount) AS lo_AvgAmount, max(AvgAmount) - min(AvgAmount) AS r_AvgAmount, min(StdAmount) AS lo_StdAmount, max(StdAmount) - min(StdAmount) AS r_StdAmount, min(MaxAmount) AS lo_MaxAmount, max(MaxAmount) - min(MaxAmount) AS r_MaxAmount, min(MinAmount) AS lo_MinAmount, max(MinAmount) - min(MinAmount) AS r_MinAmount, min(MedianAmount) AS lo_MedianAmount, max(MedianAmount) - min(MedianAmount) AS r_MedianAmount, min(TotalValue) AS lo_TotalValue, max(TotalValue) - min(TotalValue) AS r_TotalValue, min(AvgValue) AS lo_AvgValue, max(AvgValue) - min(AvgValue) AS r_AvgValue, min(MaxValue) AS lo_MaxValue, max(MaxValue) - min(MaxValue) AS r_MaxValue, min(UniqueProducts) AS lo_UniqueProducts, max(UniqueProducts) - min(UniqueProducts) AS r_UniqueProducts, min(UniqueCategories) AS lo_UniqueCategories, max(UniqueCategories) - min(UniqueCategories) AS r_UniqueCategories, min(UniqueProviders) AS lo_UniqueProviders, max(UniqueProviders) - min(UniqueProviders) AS r_UniqueProviders, min(UniqueChannels) AS lo_UniqueChannels, max(UniqueChannels) - min(UniqueChannels) AS r_UniqueChannels, min(FraudCount) AS lo_FraudCount, max(FraudCount) - min(FraudCount) AS r_FraudCount, min(PositiveCount) AS lo_PositiveCount, max(PositiveCount) - min(PositiveCount) AS r_PositiveCount, min(NegativeCount) AS lo_NegativeCount, max(NegativeCount) - min(NegativeCount) AS r_NegativeCount, min(FraudRate) AS lo_FraudRate, max(FraudRate) - min(FraudRate) AS r_FraudRate, min(PositiveAmountRatio) AS lo_PositiveAmountRatio, max(PositiveAmountRatio) - min(PositiveAmountRatio) AS r_PositiveAmountRatio, min(TenureDays) AS lo_TenureDays, max(TenureDays) - min(TenureDays) AS r_TenureDays, min(TransactionVelocity) AS lo_TransactionVelocity, max(TransactionVelocity) - min(TransactionVelocity) AS r_TransactionVelocity, min(Recency) AS lo_Recency, max(Recency) - min(Recency) AS r_Recency, min(Frequency) AS lo_Frequency, max(Frequency) - min(Frequency) AS r_Frequency, min(Monetary) AS lo_Monetary, max(Monetary) - min(Monetary) AS r_Monetary FROM x)
SELECT x.CustomerId, (x.TotalTransactions - s.lo_TotalTransactions) / CASE WHEN s.r_TotalTransactions IS NULL OR s.r_TotalTransactions = 0 THEN 1.0 ELSE s.r_TotalTransactions END AS TotalTransactions, (x.UniqueBatches - s.lo_UniqueBatches) / CASE WHEN s.r_UniqueBatches IS NULL OR s.r_UniqueBatches = 0 THEN 1.0 ELSE s.r_UniqueBatches END AS UniqueBatches, (x.TotalAmount - s.lo_TotalAmount) / CASE WHEN s.r_TotalAmount IS NULL OR s.r_TotalAmount = 0 THEN 1.0 ELSE s.r_TotalAmount END AS TotalAmount, (x.AvgAmount - s.lo_AvgAmount) / CASE WHEN s.r_AvgAmount IS NULL OR s.r_AvgAmount = 0 THEN 1.0 ELSE s.r_AvgAmount END AS AvgAmount, (x.StdAmount - s.lo_StdAmount) / CASE WHEN s.r_StdAmount IS NULL OR s.r_StdAmount = 0 THEN 1.0 ELSE s.r_StdAmount END AS StdAmount, (x.MaxAmount - s.lo_MaxAmount) / CASE WHEN s.r_MaxAmount IS NULL OR s.r_MaxAmount = 0 THEN 1.0 ELSE s.r_MaxAmount END AS MaxAmount, (x.MinAmount - s.lo_MinAmount) / CASE WHEN s.r_MinAmount IS NULL OR s.r_MinAmount = 0 THEN 1.0 ELSE s.r_MinAmount END AS MinAmount, (x.MedianAmount - s.lo_MedianAmount) / CASE WHEN s.r_MedianAmount IS NULL OR s.r_MedianAmount = 0 THEN 1.0 ELSE s.r_MedianAmount END AS MedianAmount, (x.TotalValue - s.lo_TotalValue) / CASE WHEN s.r_TotalValue IS NULL OR s.r_TotalValue = 0 THEN 1.0 ELSE s.r_TotalValue END AS TotalValue, (x.AvgValue - s.lo_AvgValue) / CASE WHEN s.r_AvgValue IS NULL OR s.r_AvgValue = 0 THEN 1.0 ELSE s.r_AvgValue END AS AvgValue, (x.MaxValue - s.lo_MaxValue) / CASE WHEN s.r_MaxValue IS NULL OR s.r_MaxValue = 0 THEN 1.0 ELSE s.r_MaxValue END AS MaxValue, (x.UniqueProducts - s.lo_UniqueProducts) / CASE WHEN s.r_UniqueProducts IS NULL OR s.r_UniqueProducts = 0 THEN 1.0 ELSE s.r_UniqueProducts END AS UniqueProducts, (x.UniqueCategories - s.lo_UniqueCategories) / CASE WHEN s.r_UniqueCategories IS NULL OR s.r_UniqueCategories = 0 THEN 1.0 ELSE s.r_UniqueCategories END AS UniqueCategories, (x.UniqueProviders - s.lo_UniqueProviders) / CASE WHEN s.r_UniqueProviders IS NULL OR s.r_UniqueProviders = 0 THEN 1.0 ELSE s.r_UniqueProviders END AS UniqueProviders, (x.UniqueChannels - s.lo_UniqueChannels) / CASE WHEN s.r_UniqueChannels IS NULL OR s.r_UniqueChannels = 0 THEN 1.0 ELSE s.r_UniqueChannels END AS UniqueChannels, (x.FraudCount - s.lo_FraudCount) / CASE WHEN s.r_FraudCount IS NULL OR s.r_FraudCount = 0 THEN 1.0 ELSE s.r_FraudCount END AS FraudCount, (x.PositiveCount - s.lo_PositiveCount) / CASE WHEN s.r_PositiveCount IS NULL OR s.r_PositiveCount = 0 THEN 1.0 ELSE s.r_PositiveCount END AS PositiveCount, (x.NegativeCount - s.lo_NegativeCount) / CASE WHEN s.r_NegativeCount IS NULL OR s.r_NegativeCount = 0 THEN 1.0 ELSE s.r_NegativeCount END AS NegativeCount, (x.FraudRate - s.lo_FraudRate) / CASE WHEN s.r_FraudRate IS NULL OR s.r_FraudRate = 0 THEN 1.0 ELSE s.r_FraudRate END AS FraudRate, (x.PositiveAmountRatio - s.lo_PositiveAmountRatio) / CASE WHEN s.r_PositiveAmountRatio IS NULL OR s.r_PositiveAmountRatio = 0 THEN 1.0 ELSE s.r_PositiveAmountRatio END AS PositiveAmountRatio, (x.TenureDays - s.lo_TenureDays) / CASE WHEN s.r_TenureDays IS NULL OR s.r_TenureDays = 0 THEN 1.0 ELSE s.r_TenureDays END AS TenureDays, (x.TransactionVelocity - s.lo_TransactionVelocity) / CASE WHEN s.r_TransactionVelocity IS NULL OR s.r_TransactionVelocity = 0 THEN 1.0 ELSE s.r_TransactionVelocity END AS TransactionVelocity, (x.Recency - s.lo_Recency) / CASE WHEN s.r_Recency IS NULL OR s.r_Recency = 0 THEN 1.0 ELSE s.r_Recency END AS Recency, (x.Frequency - s.lo_Frequency) / CASE WHEN s.r_Frequency IS NULL OR s.r_Frequency = 0 THEN 1.0 ELSE s.r_Frequency END AS Frequency, (x.Monetary - s.lo_Monetary) / CASE WHEN s.r_Monetary IS NULL OR s.r_Monetary = 0 THEN 1.0 ELSE s.r_Monetary END AS Monetary FROM x, s
