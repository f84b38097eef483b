-- Each transaction with hour, day, month, year, weekday (Monday 0) and weekend flag of its UTC time.
SELECT TransactionId, BatchId, AccountId, SubscriptionId, CustomerId, CurrencyCode, CountryCode, ProviderId, ProductId, ProductCategory, ChannelId, Amount, Value, TransactionStartTime, PricingStrategy, FraudResult,
  CAST(hour(ts) AS INTEGER) AS TransactionHour, CAST(day(ts) AS INTEGER) AS TransactionDay,
  CAST(month(ts) AS INTEGER) AS TransactionMonth, CAST(year(ts) AS INTEGER) AS TransactionYear,
  CAST(isodow(ts) - 1 AS INTEGER) AS TransactionDayOfWeek, CAST(coalesce(isodow(ts) >= 6, false) AS INTEGER) AS IsWeekend
FROM {{typed_transactions}} t
