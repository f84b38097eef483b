-- The typed transaction table: NaN Amount as null, parsed UTC time added.
SELECT TransactionId, BatchId, AccountId, SubscriptionId, CustomerId, CurrencyCode, CountryCode, ProviderId, ProductId, ProductCategory, ChannelId, amt AS Amount, Value, TransactionStartTime, PricingStrategy, FraudResult, ts AS TransactionTime FROM {{typed_transactions}} t
