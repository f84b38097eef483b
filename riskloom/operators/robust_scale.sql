-- (x - median) / (q3 - q1) per model feature; a zero range reads as 1.
WITH x AS {{labelled_numbers}}, s AS (SELECT quantile_cont(TotalTransactions, 0.5) AS m_TotalTransactions, quantile_cont(TotalTransactions, 0.75) - quantile_cont(TotalTransactions, 0.25) AS r_TotalTransactions, quantile_cont(UniqueBatches, 0.5) AS m_UniqueBatches, quantile_cont(UniqueBatches, 0.75) - quantile_cont(UniqueBatches, 0.25) AS r_UniqueBatches, quantile_cont(TotalAmount, 0.5) AS m_TotalAmount, quantile_cont(TotalAmount, 0.75) - quantile_cont(TotalAmount, 0.25) AS r_TotalAmount, quantile_cont(AvgAmount, 0.5) AS m_AvgAmount, quantile_cont(AvgAmount, 0.75) - quantile_cont(AvgAmount, 0.25) AS r_AvgAmount, quantile_cont(StdAmount, 0.5) AS m_StdAmount, quantile_cont(StdAmount, 0.75) - quantile_cont(StdAmount, 0.25) AS r_StdAmount, quantile_cont(MaxAmount, 0.5) AS m_MaxAmount, quantile_cont(MaxAmount, 0.75) - quantile_cont(MaxAmount, 0.25) AS r_MaxAmount, quantile_cont(MinAmount, 0.5) AS m_MinAmount, quantile_cont(MinAmount, 0.75) - quantile_cont(MinAmount, 0.25) AS r_MinAmount, quantile_cont(MedianAmount, 0.5) AS m_MedianAmount, quantile_cont(MedianAmount, 0.75) - quantile_cont(MedianAmount, 0.25) AS r_MedianAmount, quantile_cont(TotalValue, 0.5) AS m_TotalValue, quantile_cont(TotalValue, 0.75) - quantile_cont(TotalValue, 0.25) AS r_TotalValue, quantile_cont(AvgValue, 0.5) AS m_AvgValue, quantile_cont(AvgValue, 0.75) - quantile_cont(AvgValue, 0.25) AS r_AvgValue, quantile_cont(MaxValue, 0.5) AS m_MaxValue, quantile_cont(MaxValue, 0.75) - quantile_cont(MaxValue, 0.25) AS r_MaxValue, quantile_cont(UniqueProducts, 0.5) AS m_UniqueProducts, quantile_cont(UniqueProducts, 0.75) - quantile_cont(UniqueProducts, 0.25) AS r_UniqueProducts, quantile_cont(UniqueCategories, 0.5) AS m_UniqueCategories, quantile_cont(UniqueCategories, 0.75) - quantile_cont(UniqueCategories, 0.25) AS r_UniqueCategories, quantile_cont(UniqueProviders, 0.5) AS m_UniqueProviders, quantile_cont(UniqueProviders, 0.75) - quantile_cont(UniqueProviders, 0.25) AS r_UniqueProviders, quantile_cont(UniqueChannels, 0.5) AS m_UniqueChannels, quantile_cont(UniqueChannels, 0.75) - quantile_cont(UniqueChannels, 0.25) AS r_UniqueChannels, quantile_cont(FraudCount, 0.5) AS m_FraudCount, quantile_cont(FraudCount, 0.75) - quantile_cont(FraudCount, 0.25) AS r_FraudCount, quantile_cont(PositiveCount, 0.5) AS m_PositiveCount, quantile_cont(PositiveCount, 0.75) - quantile_cont(PositiveCount, 0.25) AS r_PositiveCount, quantile_cont(NegativeCount, 0.5) AS m_NegativeCount, quantile_cont(NegativeCount, 0.75) - quantile_cont(NegativeCount, 0.25) AS r_NegativeCount, quantile_cont(FraudRate, 0.5) AS m_FraudRate, quantile_cont(FraudRate, 0.75) - quantile_cont(FraudRate, 0.25) AS r_FraudRate, quantile_cont(PositiveAmountRatio, 0.5) AS m_PositiveAmountRatio, quantile_cont(PositiveAmountRatio, 0.75) - quantile_cont(PositiveAmountRatio, 0.25) AS r_PositiveAmountRatio, quantile_cont(TenureDays, 0.5) AS m_TenureDays, quantile_cont(TenureDays, 0.75) - quantile_cont(TenureDays, 0.25) AS r_TenureDays, quantile_cont(TransactionVelocity, 0.5) AS m_TransactionVelocity, quantile_cont(TransactionVelocity, 0.75) - quantile_cont(TransactionVelocity, 0.25) AS r_TransactionVelocity, quantile_cont(Recency, 0.5) AS m_Recency, quantile_cont(Recency, 0.75) - quantile_cont(Recency, 0.25) AS r_Recency, quantile_cont(Frequency, 0.5) AS m_Frequency, quantile_cont(Frequency, 0.75) - quantile_cont(Frequency, 0.25) AS r_Frequency, quantile_cont(Monetary, 0.5) AS m_Monetary, quantile_cont(Monetary, 0.75) - quantile_cont(Monetary, 0.25) AS r_Monetary FROM x)
SELECT x.CustomerId, (x.TotalTransactions - s.m_TotalTransactions) / CASE WHEN s.r_TotalTransactions IS NULL OR s.r_TotalTransactions = 0 THEN 1.0 ELSE s.r_TotalTransactions END AS TotalTransactions, (x.UniqueBatches - s.m_UniqueBatches) / CASE WHEN s.r_UniqueBatches IS NULL OR s.r_UniqueBatches = 0 THEN 1.0 ELSE s.r_UniqueBatches END AS UniqueBatches, (x.TotalAmount - s.m_TotalAmount) / CASE WHEN s.r_TotalAmount IS NULL OR s.r_TotalAmount = 0 THEN 1.0 ELSE s.r_TotalAmount END AS TotalAmount, (x.AvgAmount - s.m_AvgAmount) / CASE WHEN s.r_AvgAmount IS NULL OR s.r_AvgAmount = 0 THEN 1.0 ELSE s.r_AvgAmount END AS AvgAmount, (x.StdAmount - s.m_StdAmount) / CASE WHEN s.r_StdAmount IS NULL OR s.r_StdAmount = 0 THEN 1.0 ELSE s.r_StdAmount END AS StdAmount, (x.MaxAmount - s.m_MaxAmount) / CASE WHEN s.r_MaxAmount IS NULL OR s.r_MaxAmount = 0 THEN 1.0 ELSE s.r_MaxAmount END AS MaxAmount, (x.MinAmount - s.m_MinAmount) / CASE WHEN s.r_MinAmount IS NULL OR s.r_MinAmount = 0 THEN 1.0 ELSE s.r_MinAmount END AS MinAmount, (x.MedianAmount - s.m_MedianAmount) / CASE WHEN s.r_MedianAmount IS NULL OR s.r_MedianAmount = 0 THEN 1.0 ELSE s.r_MedianAmount END AS MedianAmount, (x.TotalValue - s.m_TotalValue) / CASE WHEN s.r_TotalValue IS NULL OR s.r_TotalValue = 0 THEN 1.0 ELSE s.r_TotalValue END AS TotalValue, (x.AvgValue - s.m_AvgValue) / CASE WHEN s.r_AvgValue IS NULL OR s.r_AvgValue = 0 THEN 1.0 ELSE s.r_AvgValue END AS AvgValue, (x.MaxValue - s.m_MaxValue) / CASE WHEN s.r_MaxValue IS NULL OR s.r_MaxValue = 0 THEN 1.0 ELSE s.r_MaxValue END AS MaxValue, (x.UniqueProducts - s.m_UniqueProducts) / CASE WHEN s.r_UniqueProducts IS NULL OR s.r_UniqueProducts = 0 THEN 1.0 ELSE s.r_UniqueProducts END AS UniqueProducts, (x.UniqueCategories - s.m_UniqueCategories) / CASE WHEN s.r_UniqueCategories IS NULL OR s.r_UniqueCategories = 0 THEN 1.0 ELSE s.r_UniqueCategories END AS UniqueCategories, (x.UniqueProviders - s.m_UniqueProviders) / CASE WHEN s.r_UniqueProviders IS NULL OR s.r_UniqueProviders = 0 THEN 1.0 ELSE s.r_UniqueProviders END AS UniqueProviders, (x.UniqueChannels - s.m_UniqueChannels) / CASE WHEN s.r_UniqueChannels IS NULL OR s.r_UniqueChannels = 0 THEN 1.0 ELSE s.r_UniqueChannels END AS UniqueChannels, (x.FraudCount - s.m_FraudCount) / CASE WHEN s.r_FraudCount IS NULL OR s.r_FraudCount = 0 THEN 1.0 ELSE s.r_FraudCount END AS FraudCount, (x.PositiveCount - s.m_PositiveCount) / CASE WHEN s.r_PositiveCount IS NULL OR s.r_PositiveCount = 0 THEN 1.0 ELSE s.r_PositiveCount END AS PositiveCount, (x.NegativeCount - s.m_NegativeCount) / CASE WHEN s.r_NegativeCount IS NULL OR s.r_NegativeCount = 0 THEN 1.0 ELSE s.r_NegativeCount END AS NegativeCount, (x.FraudRate - s.m_FraudRate) / CASE WHEN s.r_FraudRate IS NULL OR s.r_FraudRate = 0 THEN 1.0 ELSE s.r_FraudRate END AS FraudRate, (x.PositiveAmountRatio - s.m_PositiveAmountRatio) / CASE WHEN s.r_PositiveAmountRatio IS NULL OR s.r_PositiveAmountRatio = 0 THEN 1.0 ELSE s.r_PositiveAmountRatio END AS PositiveAmountRatio, (x.TenureDays - s.m_TenureDays) / CASE WHEN s.r_TenureDays IS NULL OR s.r_TenureDays = 0 THEN 1.0 ELSE s.r_TenureDays END AS TenureDays, (x.TransactionVelocity - s.m_TransactionVelocity) / CASE WHEN s.r_TransactionVelocity IS NULL OR s.r_TransactionVelocity = 0 THEN 1.0 ELSE s.r_TransactionVelocity END AS TransactionVelocity, (x.Recency - s.m_Recency) / CASE WHEN s.r_Recency IS NULL OR s.r_Recency = 0 THEN 1.0 ELSE s.r_Recency END AS Recency, (x.Frequency - s.m_Frequency) / CASE WHEN s.r_Frequency IS NULL OR s.r_Frequency = 0 THEN 1.0 ELSE s.r_Frequency END AS Frequency, (x.Monetary - s.m_Monetary) / CASE WHEN s.r_Monetary IS NULL OR s.r_Monetary = 0 THEN 1.0 ELSE s.r_Monetary END AS Monetary FROM x, s
