-- Exact distinct non-null values of each text column.
SELECT 'TransactionId' AS "column", count(DISTINCT TransactionId) AS distinct_values FROM transactions
UNION ALL SELECT 'BatchId' AS "column", count(DISTINCT BatchId) AS distinct_values FROM transactions
UNION ALL SELECT 'AccountId' AS "column", count(DISTINCT AccountId) AS distinct_values FROM transactions
UNION ALL SELECT 'SubscriptionId' AS "column", count(DISTINCT SubscriptionId) AS distinct_values FROM transactions
UNION ALL SELECT 'CustomerId' AS "column", count(DISTINCT CustomerId) AS distinct_values FROM transactions
UNION ALL SELECT 'CurrencyCode' AS "column", count(DISTINCT CurrencyCode) AS distinct_values FROM transactions
UNION ALL SELECT 'ProviderId' AS "column", count(DISTINCT ProviderId) AS distinct_values FROM transactions
UNION ALL SELECT 'ProductId' AS "column", count(DISTINCT ProductId) AS distinct_values FROM transactions
UNION ALL SELECT 'ProductCategory' AS "column", count(DISTINCT ProductCategory) AS distinct_values FROM transactions
UNION ALL SELECT 'ChannelId' AS "column", count(DISTINCT ChannelId) AS distinct_values FROM transactions
