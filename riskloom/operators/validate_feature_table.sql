-- The scoring record rules on the typed labelled customer table.
SELECT CustomerId, len(e) = 0 AS is_valid, e AS errors FROM (SELECT CustomerId, list_filter([CASE WHEN NOT coalesce(CAST(AvgAmount AS DOUBLE) IS NOT NULL, false) THEN 'AvgAmount' END, CASE WHEN NOT coalesce(CAST(AvgValue AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(AvgValue AS DOUBLE)) AND CAST(AvgValue AS DOUBLE) >= 0, false) THEN 'AvgValue' END, CASE WHEN NOT coalesce(coalesce(CAST(FraudCount AS DOUBLE), 0.0) IS NOT NULL AND NOT isnan(coalesce(CAST(FraudCount AS DOUBLE), 0.0)) AND coalesce(CAST(FraudCount AS DOUBLE), 0.0) >= 0 AND coalesce(CAST(FraudCount AS DOUBLE), 0.0) = floor(coalesce(CAST(FraudCount AS DOUBLE), 0.0)), false) THEN 'FraudCount' END, CASE WHEN NOT coalesce(coalesce(CAST(FraudRate AS DOUBLE), 0.0) IS NOT NULL AND NOT isnan(coalesce(CAST(FraudRate AS DOUBLE), 0.0)) AND coalesce(CAST(FraudRate AS DOUBLE), 0.0) >= 0 AND coalesce(CAST(FraudRate AS DOUBLE), 0.0) <= 1, false) THEN 'FraudRate' END, CASE WHEN NOT coalesce(CAST(Frequency AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(Frequency AS DOUBLE)) AND CAST(Frequency AS DOUBLE) >= 1 AND CAST(Frequency AS DOUBLE) = floor(CAST(Frequency AS DOUBLE)), false) THEN 'Frequency' END, CASE WHEN NOT coalesce(CAST(MaxAmount AS DOUBLE) IS NOT NULL, false) THEN 'MaxAmount' END, CASE WHEN NOT coalesce(CAST(MaxValue AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(MaxValue AS DOUBLE)) AND CAST(MaxValue AS DOUBLE) >= 0, false) THEN 'MaxValue' END, CASE WHEN NOT coalesce(CAST(MedianAmount AS DOUBLE) IS NOT NULL, false) THEN 'MedianAmount' END, CASE WHEN NOT coalesce(CAST(MinAmount AS DOUBLE) IS NOT NULL, false) THEN 'MinAmount' END, CASE WHEN NOT coalesce(CAST(Monetary AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(Monetary AS DOUBLE)) AND CAST(Monetary AS DOUBLE) >= 0, false) THEN 'Monetary' END, CASE WHEN NOT coalesce(CAST(NegativeCount AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(NegativeCount AS DOUBLE)) AND CAST(NegativeCount AS DOUBLE) >= 0 AND CAST(NegativeCount AS DOUBLE) = floor(CAST(NegativeCount AS DOUBLE)), false) THEN 'NegativeCount' END, CASE WHEN NOT coalesce(CAST(PositiveAmountRatio AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(PositiveAmountRatio AS DOUBLE)) AND CAST(PositiveAmountRatio AS DOUBLE) >= 0 AND CAST(PositiveAmountRatio AS DOUBLE) <= 1, false) THEN 'PositiveAmountRatio' END, CASE WHEN NOT coalesce(CAST(PositiveCount AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(PositiveCount AS DOUBLE)) AND CAST(PositiveCount AS DOUBLE) >= 0 AND CAST(PositiveCount AS DOUBLE) = floor(CAST(PositiveCount AS DOUBLE)), false) THEN 'PositiveCount' END, CASE WHEN NOT coalesce(CAST(Recency AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(Recency AS DOUBLE)) AND CAST(Recency AS DOUBLE) >= 0 AND CAST(Recency AS DOUBLE) = floor(CAST(Recency AS DOUBLE)), false) THEN 'Recency' END, CASE WHEN NOT coalesce(coalesce(CAST(StdAmount AS DOUBLE), 0.0) IS NOT NULL AND NOT isnan(coalesce(CAST(StdAmount AS DOUBLE), 0.0)) AND coalesce(CAST(StdAmount AS DOUBLE), 0.0) >= 0, false) THEN 'StdAmount' END, CASE WHEN NOT coalesce(CAST(TenureDays AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(TenureDays AS DOUBLE)) AND CAST(TenureDays AS DOUBLE) >= 0 AND CAST(TenureDays AS DOUBLE) = floor(CAST(TenureDays AS DOUBLE)), false) THEN 'TenureDays' END, CASE WHEN NOT coalesce(CAST(TotalAmount AS DOUBLE) IS NOT NULL, false) THEN 'TotalAmount' END, CASE WHEN NOT coalesce(CAST(TotalTransactions AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(TotalTransactions AS DOUBLE)) AND CAST(TotalTransactions AS DOUBLE) >= 0, false) THEN 'TotalTransactions' END, CASE WHEN NOT coalesce(CAST(TotalValue AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(TotalValue AS DOUBLE)) AND CAST(TotalValue AS DOUBLE) >= 0, false) THEN 'TotalValue' END, CASE WHEN NOT coalesce(CAST(TransactionVelocity AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(TransactionVelocity AS DOUBLE)) AND CAST(TransactionVelocity AS DOUBLE) >= 0, false) THEN 'TransactionVelocity' END, CASE WHEN NOT coalesce(CAST(UniqueBatches AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(UniqueBatches AS DOUBLE)) AND CAST(UniqueBatches AS DOUBLE) >= 1 AND CAST(UniqueBatches AS DOUBLE) = floor(CAST(UniqueBatches AS DOUBLE)), false) THEN 'UniqueBatches' END, CASE WHEN NOT coalesce(CAST(UniqueCategories AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(UniqueCategories AS DOUBLE)) AND CAST(UniqueCategories AS DOUBLE) >= 1 AND CAST(UniqueCategories AS DOUBLE) = floor(CAST(UniqueCategories AS DOUBLE)), false) THEN 'UniqueCategories' END, CASE WHEN NOT coalesce(CAST(UniqueChannels AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(UniqueChannels AS DOUBLE)) AND CAST(UniqueChannels AS DOUBLE) >= 1 AND CAST(UniqueChannels AS DOUBLE) = floor(CAST(UniqueChannels AS DOUBLE)), false) THEN 'UniqueChannels' END, CASE WHEN NOT coalesce(CAST(UniqueProducts AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(UniqueProducts AS DOUBLE)) AND CAST(UniqueProducts AS DOUBLE) >= 1 AND CAST(UniqueProducts AS DOUBLE) = floor(CAST(UniqueProducts AS DOUBLE)), false) THEN 'UniqueProducts' END, CASE WHEN NOT coalesce(CAST(UniqueProviders AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(UniqueProviders AS DOUBLE)) AND CAST(UniqueProviders AS DOUBLE) >= 1 AND CAST(UniqueProviders AS DOUBLE) = floor(CAST(UniqueProviders AS DOUBLE)), false) THEN 'UniqueProviders' END], lambda x: x IS NOT NULL) AS e FROM labelled_customers)
