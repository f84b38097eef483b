-- Key, the 25 model features in order, and the label, as stored.
SELECT CustomerId, TotalTransactions, UniqueBatches, TotalAmount, AvgAmount, StdAmount, MaxAmount, MinAmount, MedianAmount, TotalValue, AvgValue, MaxValue, UniqueProducts, UniqueCategories, UniqueProviders, UniqueChannels, FraudCount, PositiveCount, NegativeCount, FraudRate, PositiveAmountRatio, TenureDays, TransactionVelocity, Recency, Frequency, Monetary, is_high_risk FROM labelled_customers
