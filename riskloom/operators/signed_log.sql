-- Amount and Value replaced by sign(x) * ln(1 + |x|).
SELECT TransactionId, BatchId, AccountId, SubscriptionId, CustomerId, CurrencyCode, CountryCode, ProviderId, ProductId, ProductCategory, ChannelId, sign(amt) * ln(1 + abs(amt)) AS Amount, sign(CAST(Value AS DOUBLE)) * ln(1 + abs(CAST(Value AS DOUBLE))) AS Value, TransactionStartTime, PricingStrategy, FraudResult FROM {{typed_transactions}} t
