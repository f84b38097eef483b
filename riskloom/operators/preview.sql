-- The first five rows by TransactionId, nulls last, other columns breaking ties.
SELECT * FROM transactions ORDER BY TransactionId ASC NULLS LAST, BatchId ASC NULLS LAST, AccountId ASC NULLS LAST, SubscriptionId ASC NULLS LAST, CustomerId ASC NULLS LAST, CurrencyCode ASC NULLS LAST, CountryCode ASC NULLS LAST, ProviderId ASC NULLS LAST, ProductId ASC NULLS LAST, ProductCategory ASC NULLS LAST, ChannelId ASC NULLS LAST, Amount ASC NULLS LAST, Value ASC NULLS LAST, TransactionStartTime ASC NULLS LAST, PricingStrategy ASC NULLS LAST, FraudResult ASC NULLS LAST LIMIT 5
