-- (x - mean) / population deviation per model feature; zero deviation reads as 1.
WITH x AS {{labelled_numbers}}, s AS (SELECT avg(TotalTransactions) AS m_TotalTransactions, stddev_pop(TotalTransactions) AS s_TotalTransactions, avg(UniqueBatches) AS m_UniqueBatches, stddev_pop(UniqueBatches) AS s_UniqueBatches, avg(TotalAmount) AS m_TotalAmount, stddev_pop(TotalAmount) AS s_TotalAmount, avg(AvgAmount) AS m_AvgAmount, stddev_pop(AvgAmount) AS s_AvgAmount, avg(StdAmount) AS m_StdAmount, stddev_pop(StdAmount) AS s_StdAmount, avg(MaxAmount) AS m_MaxAmount, stddev_pop(MaxAmount) AS s_MaxAmount, avg(MinAmount) AS m_MinAmount, stddev_pop(MinAmount) AS s_MinAmount, avg(MedianAmount) AS m_MedianAmount, stddev_pop(MedianAmount) AS s_MedianAmount, avg(TotalValue) AS m_TotalValue, stddev_pop(TotalValue) AS s_TotalValue, avg(AvgValue) AS m_AvgValue, stddev_pop(AvgValue) AS s_AvgValue, avg(MaxValue) AS m_MaxValue, stddev_pop(MaxValue) AS s_MaxValue, avg(UniqueProducts) AS m_UniqueProducts, stddev_pop(UniqueProducts) AS s_UniqueProducts, avg(UniqueCategories) AS m_UniqueCategories, stddev_pop(UniqueCategories) AS s_UniqueCategories, avg(UniqueProviders) AS m_UniqueProviders, stddev_pop(UniqueProviders) AS s_UniqueProviders, avg(UniqueChannels) AS m_UniqueChannels, stddev_pop(UniqueChannels) AS s_UniqueChannels, avg(FraudCount) AS m_FraudCount, stddev_pop(FraudCount) AS s_FraudCount, avg(PositiveCount) AS m_PositiveCount, stddev_pop(PositiveCount) AS s_PositiveCount, avg(NegativeCount) AS m_NegativeCount, stddev_pop(NegativeCount) AS s_NegativeCount, avg(FraudRate) AS m_FraudRate, stddev_pop(FraudRate) AS s_FraudRate, avg(PositiveAmountRatio) AS m_PositiveAmountRatio, stddev_pop(PositiveAmountRatio) AS s_PositiveAmountRatio, avg(TenureDays) AS m_TenureDays, stddev_pop(TenureDays) AS s_TenureDays, avg(TransactionVelocity) AS m_TransactionVelocity, stddev_pop(TransactionVelocity) AS s_TransactionVelocity, avg(Recency) AS m_Recency, stddev_pop(Recency) AS s_Recency, avg(Frequency) AS m_Frequency, stddev_pop(Frequency) AS s_Frequency, avg(Monetary) AS m_Monetary, stddev_pop(Monetary) AS s_Monetary FROM x)
SELECT x.CustomerId, (x.TotalTransactions - s.m_TotalTransactions) / CASE WHEN s.s_TotalTransactions IS NULL OR s.s_TotalTransactions = 0 THEN 1.0 ELSE s.s_TotalTransactions END AS TotalTransactions, (x.UniqueBatches - s.m_UniqueBatches) / CASE WHEN s.s_UniqueBatches IS NULL OR s.s_UniqueBatches = 0 THEN 1.0 ELSE s.s_UniqueBatches END AS UniqueBatches, (x.TotalAmount - s.m_TotalAmount) / CASE WHEN s.s_TotalAmount IS NULL OR s.s_TotalAmount = 0 THEN 1.0 ELSE s.s_TotalAmount END AS TotalAmount, (x.AvgAmount - s.m_AvgAmount) / CASE WHEN s.s_AvgAmount IS NULL OR s.s_AvgAmount = 0 THEN 1.0 ELSE s.s_AvgAmount END AS AvgAmount, (x.StdAmount - s.m_StdAmount) / CASE WHEN s.s_StdAmount IS NULL OR s.s_StdAmount = 0 THEN 1.0 ELSE s.s_StdAmount END AS StdAmount, (x.MaxAmount - s.m_MaxAmount) / CASE WHEN s.s_MaxAmount IS NULL OR s.s_MaxAmount = 0 THEN 1.0 ELSE s.s_MaxAmount END AS MaxAmount, (x.MinAmount - s.m_MinAmount) / CASE WHEN s.s_MinAmount IS NULL OR s.s_MinAmount = 0 THEN 1.0 ELSE s.s_MinAmount END AS MinAmount, (x.MedianAmount - s.m_MedianAmount) / CASE WHEN s.s_MedianAmount IS NULL OR s.s_MedianAmount = 0 THEN 1.0 ELSE s.s_MedianAmount END AS MedianAmount, (x.TotalValue - s.m_TotalValue) / CASE WHEN s.s_TotalValue IS NULL OR s.s_TotalValue = 0 THEN 1.0 ELSE s.s_TotalValue END AS TotalValue, (x.AvgValue - s.m_AvgValue) / CASE WHEN s.s_AvgValue IS NULL OR s.s_AvgValue = 0 THEN 1.0 ELSE s.s_AvgValue END AS AvgValue, (x.MaxValue - s.m_MaxValue) / CASE WHEN s.s_MaxValue IS NULL OR s.s_MaxValue = 0 THEN 1.0 ELSE s.s_MaxValue END AS MaxValue, (x.UniqueProducts - s.m_UniqueProducts) / CASE WHEN s.s_UniqueProducts IS NULL OR s.s_UniqueProducts = 0 THEN 1.0 ELSE s.s_UniqueProducts END AS UniqueProducts, (x.UniqueCategories - s.m_UniqueCategories) / CASE WHEN s.s_UniqueCategories IS NULL OR s.s_UniqueCategories = 0 THEN 1.0 ELSE s.s_UniqueCategories END AS UniqueCategories, (x.UniqueProviders - s.m_UniqueProviders) / CASE WHEN s.s_UniqueProviders IS NULL OR s.s_UniqueProviders = 0 THEN 1.0 ELSE s.s_UniqueProviders END AS UniqueProviders, (x.UniqueChannels - s.m_UniqueChannels) / CASE WHEN s.s_UniqueChannels IS NULL OR s.s_UniqueChannels = 0 THEN 1.0 ELSE s.s_UniqueChannels END AS UniqueChannels, (x.FraudCount - s.m_FraudCount) / CASE WHEN s.s_FraudCount IS NULL OR s.s_FraudCount = 0 THEN 1.0 ELSE s.s_FraudCount END AS FraudCount, (x.PositiveCount - s.m_PositiveCount) / CASE WHEN s.s_PositiveCount IS NULL OR s.s_PositiveCount = 0 THEN 1.0 ELSE s.s_PositiveCount END AS PositiveCount, (x.NegativeCount - s.m_NegativeCount) / CASE WHEN s.s_NegativeCount IS NULL OR s.s_NegativeCount = 0 THEN 1.0 ELSE s.s_NegativeCount END AS NegativeCount, (x.FraudRate - s.m_FraudRate) / CASE WHEN s.s_FraudRate IS NULL OR s.s_FraudRate = 0 THEN 1.0 ELSE s.s_FraudRate END AS FraudRate, (x.PositiveAmountRatio - s.m_PositiveAmountRatio) / CASE WHEN s.s_PositiveAmountRatio IS NULL OR s.s_PositiveAmountRatio = 0 THEN 1.0 ELSE s.s_PositiveAmountRatio END AS PositiveAmountRatio, (x.TenureDays - s.m_TenureDays) / CASE WHEN s.s_TenureDays IS NULL OR s.s_TenureDays = 0 THEN 1.0 ELSE s.s_TenureDays END AS TenureDays, (x.TransactionVelocity - s.m_TransactionVelocity) / CASE WHEN s.s_TransactionVelocity IS NULL OR s.s_TransactionVelocity = 0 THEN 1.0 ELSE s.s_TransactionVelocity END AS TransactionVelocity, (x.Recency - s.m_Recency) / CASE WHEN s.s_Recency IS NULL OR s.s_Recency = 0 THEN 1.0 ELSE s.s_Recency END AS Recency, (x.Frequency - s.m_Frequency) / CASE WHEN s.s_Frequency IS NULL OR s.s_Frequency = 0 THEN 1.0 ELSE s.s_Frequency END AS Frequency, (x.Monetary - s.m_Monetary) / CASE WHEN s.s_Monetary IS NULL OR s.s_Monetary = 0 THEN 1.0 ELSE s.s_Monetary END AS Monetary FROM x, s
