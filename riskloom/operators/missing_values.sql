-- Null (or NaN Amount) count and percentage per column, worst first.
SELECT * FROM (
SELECT 'TransactionId' AS "column", count(*) FILTER (WHERE TransactionId IS NULL) AS missing, round_even(100.0 * count(*) FILTER (WHERE TransactionId IS NULL) / count(*), 4) AS missing_pct FROM transactions
UNION ALL SELECT 'BatchId' AS "column", count(*) FILTER (WHERE BatchId IS NULL) AS missing, round_even(100.0 * count(*) FILTER (WHERE BatchId IS NULL) / count(*), 4) AS missing_pct FROM transactions
UNION ALL SELECT 'AccountId' AS "column", count(*) FILTER (WHERE AccountId IS NULL) AS missing, round_even(100.0 * count(*) FILTER (WHERE AccountId IS NULL) / count(*), 4) AS missing_pct FROM transactions
UNION ALL SELECT 'SubscriptionId' AS "column", count(*) FILTER (WHERE SubscriptionId IS NULL) AS missing, round_even(100.0 * count(*) FILTER (WHERE SubscriptionId IS NULL) / count(*), 4) AS missing_pct FROM transactions
UNION ALL SELECT 'CustomerId' AS "column", count(*) FILTER (WHERE CustomerId IS NULL) AS missing, round_even(100.0 * count(*) FILTER (WHERE CustomerId IS NULL) / count(*), 4) AS missing_pct FROM transactions
UNION ALL SELECT 'CurrencyCode' AS "column", count(*) FILTER (WHERE CurrencyCode IS NULL) AS missing, round_even(100.0 * count(*) FILTER (WHERE CurrencyCode IS NULL) / count(*), 4) AS missing_pct FROM transactions
UNION ALL SELECT 'CountryCode' AS "column", count(*) FILTER (WHERE CountryCode IS NULL) AS missing, round_even(100.0 * count(*) FILTER (WHERE CountryCode IS NULL) / count(*), 4) AS missing_pct FROM transactions
UNION ALL SELECT 'ProviderId' AS "column", count(*) FILTER (WHERE ProviderId IS NULL) AS missing, round_even(100.0 * count(*) FILTER (WHERE ProviderId IS NULL) / count(*), 4) AS missing_pct FROM transactions
UNION ALL SELECT 'ProductId' AS "column", count(*) FILTER (WHERE ProductId IS NULL) AS missing, round_even(100.0 * count(*) FILTER (WHERE ProductId IS NULL) / count(*), 4) AS missing_pct FROM transactions
UNION ALL SELECT 'ProductCategory' AS "column", count(*) FILTER (WHERE ProductCategory IS NULL) AS missing, round_even(100.0 * count(*) FILTER (WHERE ProductCategory IS NULL) / count(*), 4) AS missing_pct FROM transactions
UNION ALL SELECT 'ChannelId' AS "column", count(*) FILTER (WHERE ChannelId IS NULL) AS missing, round_even(100.0 * count(*) FILTER (WHERE ChannelId IS NULL) / count(*), 4) AS missing_pct FROM transactions
UNION ALL SELECT 'Amount' AS "column", count(*) FILTER (WHERE Amount IS NULL OR isnan(Amount)) AS missing, round_even(100.0 * count(*) FILTER (WHERE Amount IS NULL OR isnan(Amount)) / count(*), 4) AS missing_pct FROM transactions
UNION ALL SELECT 'Value' AS "column", count(*) FILTER (WHERE Value IS NULL) AS missing, round_even(100.0 * count(*) FILTER (WHERE Value IS NULL) / count(*), 4) AS missing_pct FROM transactions
UNION ALL SELECT 'TransactionStartTime' AS "column", count(*) FILTER (WHERE TransactionStartTime IS NULL) AS missing, round_even(100.0 * count(*) FILTER (WHERE TransactionStartTime IS NULL) / count(*), 4) AS missing_pct FROM transactions
UNION ALL SELECT 'PricingStrategy' AS "column", count(*) FILTER (WHERE PricingStrategy IS NULL) AS missing, round_even(100.0 * count(*) FILTER (WHERE PricingStrategy IS NULL) / count(*), 4) AS missing_pct FROM transactions
UNION ALL SELECT 'FraudResult' AS "column", count(*) FILTER (WHERE FraudResult IS NULL) AS missing, round_even(100.0 * count(*) FILTER (WHERE FraudResult IS NULL) / count(*), 4) AS missing_pct FROM transactions) ORDER BY missing_pct DESC, "column"
