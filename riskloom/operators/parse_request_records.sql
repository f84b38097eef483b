-- Each distinct request: whether the body is a JSON object, and its absent, null and unknown fields.
WITH r AS (SELECT DISTINCT request_id, received_at, customer_id, body FROM score_requests),
p0 AS (SELECT *, json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT' AS is_obj FROM r),
p AS (SELECT request_id, received_at, customer_id, CASE WHEN is_obj THEN body END AS body, CASE WHEN is_obj THEN json_keys(CASE WHEN is_obj THEN body END) END AS k FROM p0)
SELECT request_id, received_at AT TIME ZONE 'UTC' AS received_at, customer_id, coalesce(k IS NOT NULL, false) AS is_object,
  CASE WHEN k IS NOT NULL THEN list_sort(list_filter(['TotalTransactions', 'UniqueBatches', 'TotalAmount', 'AvgAmount', 'StdAmount', 'MaxAmount', 'MinAmount', 'MedianAmount', 'TotalValue', 'AvgValue', 'MaxValue', 'UniqueProducts', 'UniqueCategories', 'UniqueProviders', 'UniqueChannels', 'FraudCount', 'PositiveCount', 'NegativeCount', 'FraudRate', 'PositiveAmountRatio', 'TenureDays', 'TransactionVelocity', 'Recency', 'Frequency', 'Monetary'], lambda f: NOT list_contains(k, f))) END AS absent,
  CASE WHEN k IS NOT NULL THEN list_filter([CASE WHEN json_type(body, '$.AvgAmount') = 'NULL' THEN 'AvgAmount' END, CASE WHEN json_type(body, '$.AvgValue') = 'NULL' THEN 'AvgValue' END, CASE WHEN json_type(body, '$.FraudCount') = 'NULL' THEN 'FraudCount' END, CASE WHEN json_type(body, '$.FraudRate') = 'NULL' THEN 'FraudRate' END, CASE WHEN json_type(body, '$.Frequency') = 'NULL' THEN 'Frequency' END, CASE WHEN json_type(body, '$.MaxAmount') = 'NULL' THEN 'MaxAmount' END, CASE WHEN json_type(body, '$.MaxValue') = 'NULL' THEN 'MaxValue' END, CASE WHEN json_type(body, '$.MedianAmount') = 'NULL' THEN 'MedianAmount' END, CASE WHEN json_type(body, '$.MinAmount') = 'NULL' THEN 'MinAmount' END, CASE WHEN json_type(body, '$.Monetary') = 'NULL' THEN 'Monetary' END, CASE WHEN json_type(body, '$.NegativeCount') = 'NULL' THEN 'NegativeCount' END, CASE WHEN json_type(body, '$.PositiveAmountRatio') = 'NULL' THEN 'PositiveAmountRatio' END, CASE WHEN json_type(body, '$.PositiveCount') = 'NULL' THEN 'PositiveCount' END, CASE WHEN json_type(body, '$.Recency') = 'NULL' THEN 'Recency' END, CASE WHEN json_type(body, '$.StdAmount') = 'NULL' THEN 'StdAmount' END, CASE WHEN json_type(body, '$.TenureDays') = 'NULL' THEN 'TenureDays' END, CASE WHEN json_type(body, '$.TotalAmount') = 'NULL' THEN 'TotalAmount' END, CASE WHEN json_type(body, '$.TotalTransactions') = 'NULL' THEN 'TotalTransactions' END, CASE WHEN json_type(body, '$.TotalValue') = 'NULL' THEN 'TotalValue' END, CASE WHEN json_type(body, '$.TransactionVelocity') = 'NULL' THEN 'TransactionVelocity' END, CASE WHEN json_type(body, '$.UniqueBatches') = 'NULL' THEN 'UniqueBatches' END, CASE WHEN json_type(body, '$.UniqueCategories') = 'NULL' THEN 'UniqueCategories' END, CASE WHEN json_type(body, '$.UniqueChannels') = 'NULL' THEN 'UniqueChannels' END, CASE WHEN json_type(body, '$.UniqueProducts') = 'NULL' THEN 'UniqueProducts' END, CASE WHEN json_type(body, '$.UniqueProviders') = 'NULL' THEN 'UniqueProviders' END], lambda x: x IS NOT NULL) END AS nulls,
  CASE WHEN k IS NOT NULL THEN list_sort(list_distinct(list_filter(k, lambda x: NOT list_contains(['TotalTransactions', 'UniqueBatches', 'TotalAmount', 'AvgAmount', 'StdAmount', 'MaxAmount', 'MinAmount', 'MedianAmount', 'TotalValue', 'AvgValue', 'MaxValue', 'UniqueProducts', 'UniqueCategories', 'UniqueProviders', 'UniqueChannels', 'FraudCount', 'PositiveCount', 'NegativeCount', 'FraudRate', 'PositiveAmountRatio', 'TenureDays', 'TransactionVelocity', 'Recency', 'Frequency', 'Monetary'], x)))) END AS extra
FROM p
