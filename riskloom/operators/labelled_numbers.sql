-- The 25 model features of the labelled customers as doubles, NaN read as null.
SELECT CustomerId, CASE WHEN isnan(CAST(TotalTransactions AS DOUBLE)) THEN NULL ELSE CAST(TotalTransactions AS DOUBLE) END AS TotalTransactions, CASE WHEN isnan(CAST(UniqueBatches AS DOUBLE)) THEN NULL ELSE CAST(UniqueBatches AS DOUBLE) END AS UniqueBatches, CASE WHEN isnan(CAST(TotalAmount AS DOUBLE)) THEN NULL ELSE CAST(TotalAmount AS DOUBLE) END AS TotalAmount, CASE WHEN isnan(CAST(AvgAmount AS DOUBLE)) THEN NULL ELSE CAST(AvgAmount AS DOUBLE) END AS AvgAmount, CASE WHEN isnan(CAST(StdAmount AS DOUBLE)) THEN NULL ELSE CAST(StdAmount AS DOUBLE) END AS StdAmount, CASE WHEN isnan(CAST(MaxAmount AS DOUBLE)) THEN NULL ELSE CAST(MaxAmount AS DOUBLE) END AS MaxAmount, CASE WHEN isnan(CAST(MinAmount AS DOUBLE)) THEN NULL ELSE CAST(MinAmount AS DOUBLE) END AS MinAmount, CASE WHEN isnan(CAST(MedianAmount AS DOUBLE)) THEN NULL ELSE CAST(MedianAmount AS DOUBLE) END AS MedianAmount, CASE WHEN isnan(CAST(TotalValue AS DOUBLE)) THEN NULL ELSE CAST(TotalValue AS DOUBLE) END AS TotalValue, CASE WHEN isnan(CAST(AvgValue AS DOUBLE)) THEN NULL ELSE CAST(AvgValue AS DOUBLE) END AS AvgValue, CASE WHEN isnan(CAST(MaxValue AS DOUBLE)) THEN NULL ELSE CAST(MaxValue AS DOUBLE) END AS MaxValue, CASE WHEN isnan(CAST(UniqueProducts AS DOUBLE)) THEN NULL ELSE CAST(UniqueProducts AS DOUBLE) END AS UniqueProducts, CASE WHEN isnan(CAST(UniqueCategories AS DOUBLE)) THEN NULL ELSE CAST(UniqueCategories AS DOUBLE) END AS UniqueCategories, CASE WHEN isnan(CAST(UniqueProviders AS DOUBLE)) THEN NULL ELSE CAST(UniqueProviders AS DOUBLE) END AS UniqueProviders, CASE WHEN isnan(CAST(UniqueChannels AS DOUBLE)) THEN NULL ELSE CAST(UniqueChannels AS DOUBLE) END AS UniqueChannels, CASE WHEN isnan(CAST(FraudCount AS DOUBLE)) THEN NULL ELSE CAST(FraudCount AS DOUBLE) END AS FraudCount, CASE WHEN isnan(CAST(PositiveCount AS DOUBLE)) THEN NULL ELSE CAST(PositiveCount AS DOUBLE) END AS PositiveCount, CASE WHEN isnan(CAST(NegativeCount AS DOUBLE)) THEN NULL ELSE CAST(NegativeCount AS DOUBLE) END AS NegativeCount, CASE WHEN isnan(CAST(FraudRate AS DOUBLE)) THEN NULL ELSE CAST(FraudRate AS DOUBLE) END AS FraudRate, CASE WHEN isnan(CAST(PositiveAmountRatio AS DOUBLE)) THEN NULL ELSE CAST(PositiveAmountRatio AS DOUBLE) END AS PositiveAmountRatio, CASE WHEN isnan(CAST(TenureDays AS DOUBLE)) THEN NULL ELSE CAST(TenureDays AS DOUBLE) END AS TenureDays, CASE WHEN isnan(CAST(TransactionVelocity AS DOUBLE)) THEN NULL ELSE CAST(TransactionVelocity AS DOUBLE) END AS TransactionVelocity, CASE WHEN isnan(CAST(Recency AS DOUBLE)) THEN NULL ELSE CAST(Recency AS DOUBLE) END AS Recency, CASE WHEN isnan(CAST(Frequency AS DOUBLE)) THEN NULL ELSE CAST(Frequency AS DOUBLE) END AS Frequency, CASE WHEN isnan(CAST(Monetary AS DOUBLE)) THEN NULL ELSE CAST(Monetary AS DOUBLE) END AS Monetary FROM labelled_customers
