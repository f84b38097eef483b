-- Each distinct request validated: verdict, sorted failing fields, and the typed features of accepted records.
WITH r AS (SELECT DISTINCT request_id, customer_id, body FROM score_requests),
p0 AS (SELECT *, json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT' AS is_obj FROM r),
p AS (SELECT request_id, customer_id, CASE WHEN is_obj THEN body END AS body, CASE WHEN is_obj THEN json_keys(CASE WHEN is_obj THEN body END) END AS k FROM p0),
v AS (SELECT request_id, customer_id, k, CASE WHEN json_type(body, '$.TotalTransactions') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN TRY_CAST(json_extract(body, '$.TotalTransactions') AS DOUBLE) WHEN json_type(body, '$.TotalTransactions') = 'BOOLEAN' THEN CASE WHEN json_extract_string(body, '$.TotalTransactions') = 'true' THEN 1.0 ELSE 0.0 END WHEN json_type(body, '$.TotalTransactions') = 'VARCHAR' AND regexp_full_match(json_extract_string(body, '$.TotalTransactions'), '^\s*[+-]?((\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|(?i:nan|inf|infinity))\s*$') THEN TRY_CAST(trim(json_extract_string(body, '$.TotalTransactions')) AS DOUBLE) END AS v_TotalTransactions, CASE WHEN json_type(body, '$.UniqueBatches') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN TRY_CAST(json_extract(body, '$.UniqueBatches') AS DOUBLE) WHEN json_type(body, '$.UniqueBatches') = 'BOOLEAN' THEN CASE WHEN json_extract_string(body, '$.UniqueBatches') = 'true' THEN 1.0 ELSE 0.0 END WHEN json_type(body, '$.UniqueBatches') = 'VARCHAR' AND regexp_full_match(json_extract_string(body, '$.UniqueBatches'), '^\s*[+-]?((\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|(?i:nan|inf|infinity))\s*$') THEN TRY_CAST(trim(json_extract_string(body, '$.UniqueBatches')) AS DOUBLE) END AS v_UniqueBatches, CASE WHEN json_type(body, '$.TotalAmount') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN TRY_CAST(json_extract(body, '$.TotalAmount') AS DOUBLE) WHEN json_type(body, '$.TotalAmount') = 'BOOLEAN' THEN CASE WHEN json_extract_string(body, '$.TotalAmount') = 'true' THEN 1.0 ELSE 0.0 END WHEN json_type(body, '$.TotalAmount') = 'VARCHAR' AND regexp_full_match(json_extract_string(body, '$.TotalAmount'), '^\s*[+-]?((\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|(?i:nan|inf|infinity))\s*$') THEN TRY_CAST(trim(json_extract_string(body, '$.TotalAmount')) AS DOUBLE) END AS v_TotalAmount, CASE WHEN json_type(body, '$.AvgAmount') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN TRY_CAST(json_extract(body, '$.AvgAmount') AS DOUBLE) WHEN json_type(body, '$.AvgAmount') = 'BOOLEAN' THEN CASE WHEN json_extract_string(body, '$.AvgAmount') = 'true' THEN 1.0 ELSE 0.0 END WHEN json_type(body, '$.AvgAmount') = 'VARCHAR' AND regexp_full_match(json_extract_string(body, '$.AvgAmount'), '^\s*[+-]?((\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|(?i:nan|inf|infinity))\s*$') THEN TRY_CAST(trim(json_extract_string(body, '$.AvgAmount')) AS DOUBLE) END AS v_AvgAmount, CASE WHEN NOT list_contains(k, 'StdAmount') THEN 0.0 ELSE CASE WHEN json_type(body, '$.StdAmount') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN TRY_CAST(json_extract(body, '$.StdAmount') AS DOUBLE) WHEN json_type(body, '$.StdAmount') = 'BOOLEAN' THEN CASE WHEN json_extract_string(body, '$.StdAmount') = 'true' THEN 1.0 ELSE 0.0 END WHEN json_type(body, '$.StdAmount') = 'VARCHAR' AND regexp_full_match(json_extract_string(body, '$.StdAmount'), '^\s*[+-]?((\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|(?i:nan|inf|infinity))\s*$') THEN TRY_CAST(trim(json_extract_string(body, '$.StdAmount')) AS DOUBLE) END END AS v_StdAmount, CASE WHEN json_type(body, '$.MaxAmount') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN TRY_CAST(json_extract(body, '$.MaxAmount') AS DOUBLE) WHEN json_type(body, '$.MaxAmount') = 'BOOLEAN' THEN CASE WHEN json_extract_string(body, '$.MaxAmount') = 'true' THEN 1.0 ELSE 0.0 END WHEN json_type(body, '$.MaxAmount') = 'VARCHAR' AND regexp_full_match(json_extract_string(body, '$.MaxAmount'), '^\s*[+-]?((\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|(?i:nan|inf|infinity))\s*$') THEN TRY_CAST(trim(json_extract_string(body, '$.MaxAmount')) AS DOUBLE) END AS v_MaxAmount, CASE WHEN json_type(body, '$.MinAmount') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN TRY_CAST(json_extract(body, '$.MinAmount') AS DOUBLE) WHEN json_type(body, '$.MinAmount') = 'BOOLEAN' THEN CASE WHEN json_extract_string(body, '$.MinAmount') = 'true' THEN 1.0 ELSE 0.0 END WHEN json_type(body, '$.MinAmount') = 'VARCHAR' AND regexp_full_match(json_extract_string(body, '$.MinAmount'), '^\s*[+-]?((\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|(?i:nan|inf|infinity))\s*$') THEN TRY_CAST(trim(json_extract_string(body, '$.MinAmount')) AS DOUBLE) END AS v_MinAmount, CASE WHEN json_type(body, '$.MedianAmount') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN TRY_CAST(json_extract(body, '$.MedianAmount') AS DOUBLE) WHEN json_type(body, '$.MedianAmount') = 'BOOLEAN' THEN CASE WHEN json_extract_string(body, '$.MedianAmount') = 'true' THEN 1.0 ELSE 0.0 END WHEN json_type(body, '$.MedianAmount') = 'VARCHAR' AND regexp_full_match(json_extract_string(body, '$.MedianAmount'), '^\s*[+-]?((\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|(?i:nan|inf|infinity))\s*$') THEN TRY_CAST(trim(json_extract_string(body, '$.MedianAmount')) AS DOUBLE) END AS v_MedianAmount, CASE WHEN json_type(body, '$.TotalValue') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN TRY_CAST(json_extract(body, '$.TotalValue') AS DOUBLE) WHEN json_type(body, '$.TotalValue') = 'BOOLEAN' THEN CASE WHEN json_extract_string(body, '$.TotalValue') = 'true' THEN 1.0 ELSE 0.0 END WHEN json_type(body, '$.TotalValue') = 'VARCHAR' AND regexp_full_match(json_extract_string(body, '$.TotalValue'), '^\s*[+-]?((\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|(?i:nan|inf|infinity))\s*$') THEN TRY_CAST(trim(json_extract_string(body, '$.TotalValue')) AS DOUBLE) END AS v_TotalValue, CASE WHEN json_type(body, '$.AvgValue') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN TRY_CAST(json_extract(body, '$.AvgValue') AS DOUBLE) WHEN json_type(body, '$.AvgValue') = 'BOOLEAN' THEN CASE WHEN json_extract_string(body, '$.AvgValue') = 'true' THEN 1.0 ELSE 0.0 END WHEN json_type(body, '$.AvgValue') = 'VARCHAR' AND regexp_full_match(json_extract_string(body, '$.AvgValue'), '^\s*[+-]?((\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|(?i:nan|inf|infinity))\s*$') THEN TRY_CAST(trim(json_extract_string(body, '$.AvgValue')) AS DOUBLE) END AS v_AvgValue, CASE WHEN json_type(body, '$.MaxValue') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN TRY_CAST(json_extract(body, '$.MaxValue') AS DOUBLE) WHEN json_type(body, '$.MaxValue') = 'BOOLEAN' THEN CASE WHEN json_extract_string(body, '$.MaxValue') = 'true' THEN 1.0 ELSE 0.0 END WHEN json_type(body, '$.MaxValue') = 'VARCHAR' AND regexp_full_match(json_extract_string(body, '$.MaxValue'), '^\s*[+-]?((\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|(?i:nan|inf|infinity))\s*$') THEN TRY_CAST(trim(json_extract_string(body, '$.MaxValue')) AS DOUBLE) END AS v_MaxValue, CASE WHEN json_type(body, '$.UniqueProducts') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN TRY_CAST(json_extract(body, '$.UniqueProducts') AS DOUBLE) WHEN json_type(body, '$.UniqueProducts') = 'BOOLEAN' THEN CASE WHEN json_extract_string(body, '$.UniqueProducts') = 'true' THEN 1.0 ELSE 0.0 END WHEN json_type(body, '$.UniqueProducts') = 'VARCHAR' AND regexp_full_match(json_extract_string(body, '$.UniqueProducts'), '^\s*[+-]?((\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|(?i:nan|inf|infinity))\s*$') THEN TRY_CAST(trim(json_extract_string(body, '$.UniqueProducts')) AS DOUBLE) END AS v_UniqueProducts, CASE WHEN json_type(body, '$.UniqueCategories') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN TRY_CAST(json_extract(body, '$.UniqueCategories') AS DOUBLE) WHEN json_type(body, '$.UniqueCategories') = 'BOOLEAN' THEN CASE WHEN json_extract_string(body, '$.UniqueCategories') = 'true' THEN 1.0 ELSE 0.0 END WHEN json_type(body, '$.UniqueCategories') = 'VARCHAR' AND regexp_full_match(json_extract_string(body, '$.UniqueCategories'), '^\s*[+-]?((\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|(?i:nan|inf|infinity))\s*$') THEN TRY_CAST(trim(json_extract_string(body, '$.UniqueCategories')) AS DOUBLE) END AS v_UniqueCategories, CASE WHEN json_type(body, '$.UniqueProviders') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN TRY_CAST(json_extract(body, '$.UniqueProviders') AS DOUBLE) WHEN json_type(body, '$.UniqueProviders') = 'BOOLEAN' THEN CASE WHEN json_extract_string(body, '$.UniqueProviders') = 'true' THEN 1.0 ELSE 0.0 END WHEN json_type(body, '$.UniqueProviders') = 'VARCHAR' AND regexp_full_match(json_extract_string(body, '$.UniqueProviders'), '^\s*[+-]?((\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|(?i:nan|inf|infinity))\s*$') THEN TRY_CAST(trim(json_extract_string(body, '$.UniqueProviders')) AS DOUBLE) END AS v_UniqueProviders, CASE WHEN json_type(body, '$.UniqueChannels') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN TRY_CAST(json_extract(body, '$.UniqueChannels') AS DOUBLE) WHEN json_type(body, '$.UniqueChannels') = 'BOOLEAN' THEN CASE WHEN json_extract_string(body, '$.UniqueChannels') = 'true' THEN 1.0 ELSE 0.0 END WHEN json_type(body, '$.UniqueChannels') = 'VARCHAR' AND regexp_full_match(json_extract_string(body, '$.UniqueChannels'), '^\s*[+-]?((\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|(?i:nan|inf|infinity))\s*$') THEN TRY_CAST(trim(json_extract_string(body, '$.UniqueChannels')) AS DOUBLE) END AS v_UniqueChannels, CASE WHEN NOT list_contains(k, 'FraudCount') THEN 0.0 ELSE CASE WHEN json_type(body, '$.FraudCount') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN TRY_CAST(json_extract(body, '$.FraudCount') AS DOUBLE) WHEN json_type(body, '$.FraudCount') = 'BOOLEAN' THEN CASE WHEN json_extract_string(body, '$.FraudCount') = 'true' THEN 1.0 ELSE 0.0 END WHEN json_type(body, '$.FraudCount') = 'VARCHAR' AND regexp_full_match(json_extract_string(body, '$.FraudCount'), '^\s*[+-]?((\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|(?i:nan|inf|infinity))\s*$') THEN TRY_CAST(trim(json_extract_string(body, '$.FraudCount')) AS DOUBLE) END END AS v_FraudCount, CASE WHEN json_type(body, '$.PositiveCount') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN TRY_CAST(json_extract(body, '$.PositiveCount') AS DOUBLE) WHEN json_type(body, '$.PositiveCount') = 'BOOLEAN' THEN CASE WHEN json_extract_string(body, '$.PositiveCount') = 'true' THEN 1.0 ELSE 0.0 END WHEN json_type(body, '$.PositiveCount') = 'VARCHAR' AND regexp_full_match(json_extract_string(body, '$.PositiveCount'), '^\s*[+-]?((\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|(?i:nan|inf|infinity))\s*$') THEN TRY_CAST(trim(json_extract_string(body, '$.PositiveCount')) AS DOUBLE) END AS v_PositiveCount, CASE WHEN json_type(body, '$.NegativeCount') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN TRY_CAST(json_extract(body, '$.NegativeCount') AS DOUBLE) WHEN json_type(body, '$.NegativeCount') = 'BOOLEAN' THEN CASE WHEN json_extract_string(body, '$.NegativeCount') = 'true' THEN 1.0 ELSE 0.0 END WHEN json_type(body, '$.NegativeCount') = 'VARCHAR' AND regexp_full_match(json_extract_string(body, '$.NegativeCount'), '^\s*[+-]?((\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|(?i:nan|inf|infinity))\s*$') THEN TRY_CAST(trim(json_extract_string(body, '$.NegativeCount')) AS DOUBLE) END AS v_NegativeCount, CASE WHEN NOT list_contains(k, 'FraudRate') THEN 0.0 ELSE CASE WHEN json_type(body, '$.FraudRate') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN TRY_CAST(json_extract(body, '$.FraudRate') AS DOUBLE) WHEN json_type(body, '$.FraudRate') = 'BOOLEAN' THEN CASE WHEN json_extract_string(body, '$.FraudRate') = 'true' THEN 1.0 ELSE 0.0 END WHEN json_type(body, '$.FraudRate') = 'VARCHAR' AND regexp_full_match(json_extract_string(body, '$.FraudRate'), '^\s*[+-]?((\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|(?i:nan|inf|infinity))\s*$') THEN TRY_CAST(trim(json_extract_string(body, '$.FraudRate')) AS DOUBLE) END END AS v_FraudRate, CASE WHEN json_type(body, '$.PositiveAmountRatio') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN TRY_CAST(json_extract(body, '$.PositiveAmountRatio') AS DOUBLE) WHEN json_type(body, '$.PositiveAmountRatio') = 'BOOLEAN' THEN CASE WHEN json_extract_string(body, '$.PositiveAmountRatio') = 'true' THEN 1.0 ELSE 0.0 END WHEN json_type(body, '$.PositiveAmountRatio') = 'VARCHAR' AND regexp_full_match(json_extract_string(body, '$.PositiveAmountRatio'), '^\s*[+-]?((\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|(?i:nan|inf|infinity))\s*$') THEN TRY_CAST(trim(json_extract_string(body, '$.PositiveAmountRatio')) AS DOUBLE) END AS v_PositiveAmountRatio, CASE WHEN json_type(body, '$.TenureDays') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN TRY_CAST(json_extract(body, '$.TenureDays') AS DOUBLE) WHEN json_type(body, '$.TenureDays') = 'BOOLEAN' THEN CASE WHEN json_extract_string(body, '$.TenureDays') = 'true' THEN 1.0 ELSE 0.0 END WHEN json_type(body, '$.TenureDays') = 'VARCHAR' AND regexp_full_match(json_extract_string(body, '$.TenureDays'), '^\s*[+-]?((\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|(?i:nan|inf|infinity))\s*$') THEN TRY_CAST(trim(json_extract_string(body, '$.TenureDays')) AS DOUBLE) END AS v_TenureDays, CASE WHEN json_type(body, '$.TransactionVelocity') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN TRY_CAST(json_extract(body, '$.TransactionVelocity') AS DOUBLE) WHEN json_type(body, '$.TransactionVelocity') = 'BOOLEAN' THEN CASE WHEN json_extract_string(body, '$.TransactionVelocity') = 'true' THEN 1.0 ELSE 0.0 END WHEN json_type(body, '$.TransactionVelocity') = 'VARCHAR' AND regexp_full_match(json_extract_string(body, '$.TransactionVelocity'), '^\s*[+-]?((\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|(?i:nan|inf|infinity))\s*$') THEN TRY_CAST(trim(json_extract_string(body, '$.TransactionVelocity')) AS DOUBLE) END AS v_TransactionVelocity, CASE WHEN json_type(body, '$.Recency') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN TRY_CAST(json_extract(body, '$.Recency') AS DOUBLE) WHEN json_type(body, '$.Recency') = 'BOOLEAN' THEN CASE WHEN json_extract_string(body, '$.Recency') = 'true' THEN 1.0 ELSE 0.0 END WHEN json_type(body, '$.Recency') = 'VARCHAR' AND regexp_full_match(json_extract_string(body, '$.Recency'), '^\s*[+-]?((\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|(?i:nan|inf|infinity))\s*$') THEN TRY_CAST(trim(json_extract_string(body, '$.Recency')) AS DOUBLE) END AS v_Recency, CASE WHEN json_type(body, '$.Frequency') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN TRY_CAST(json_extract(body, '$.Frequency') AS DOUBLE) WHEN json_type(body, '$.Frequency') = 'BOOLEAN' THEN CASE WHEN json_extract_string(body, '$.Frequency') = 'true' THEN 1.0 ELSE 0.0 END WHEN json_type(body, '$.Frequency') = 'VARCHAR' AND regexp_full_match(json_extract_string(body, '$.Frequency'), '^\s*[+-]?((\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|(?i:nan|inf|infinity))\s*$') THEN TRY_CAST(trim(json_extract_string(body, '$.Frequency')) AS DOUBLE) END AS v_Frequency, CASE WHEN json_type(body, '$.Monetary') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN TRY_CAST(json_extract(body, '$.Monetary') AS DOUBLE) WHEN json_type(body, '$.Monetary') = 'BOOLEAN' THEN CASE WHEN json_extract_string(body, '$.Monetary') = 'true' THEN 1.0 ELSE 0.0 END WHEN json_type(body, '$.Monetary') = 'VARCHAR' AND regexp_full_match(json_extract_string(body, '$.Monetary'), '^\s*[+-]?((\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|(?i:nan|inf|infinity))\s*$') THEN TRY_CAST(trim(json_extract_string(body, '$.Monetary')) AS DOUBLE) END AS v_Monetary FROM p),
e AS (SELECT *, CASE WHEN k IS NULL THEN ['body'] ELSE list_filter([CASE WHEN NOT coalesce(v_AvgAmount IS NOT NULL, false) THEN 'AvgAmount' END, CASE WHEN NOT coalesce(v_AvgValue IS NOT NULL AND NOT isnan(v_AvgValue) AND v_AvgValue >= 0, false) THEN 'AvgValue' END, CASE WHEN NOT coalesce(v_FraudCount IS NOT NULL AND isfinite(v_FraudCount) AND v_FraudCount = floor(v_FraudCount) AND NOT isnan(v_FraudCount) AND v_FraudCount >= 0, false) THEN 'FraudCount' END, CASE WHEN NOT coalesce(v_FraudRate IS NOT NULL AND NOT isnan(v_FraudRate) AND v_FraudRate >= 0 AND v_FraudRate <= 1, false) THEN 'FraudRate' END, CASE WHEN NOT coalesce(v_Frequency IS NOT NULL AND isfinite(v_Frequency) AND v_Frequency = floor(v_Frequency) AND NOT isnan(v_Frequency) AND v_Frequency >= 1, false) THEN 'Frequency' END, CASE WHEN NOT coalesce(v_MaxAmount IS NOT NULL, false) THEN 'MaxAmount' END, CASE WHEN NOT coalesce(v_MaxValue IS NOT NULL AND NOT isnan(v_MaxValue) AND v_MaxValue >= 0, false) THEN 'MaxValue' END, CASE WHEN NOT coalesce(v_MedianAmount IS NOT NULL, false) THEN 'MedianAmount' END, CASE WHEN NOT coalesce(v_MinAmount IS NOT NULL, false) THEN 'MinAmount' END, CASE WHEN NOT coalesce(v_Monetary IS NOT NULL AND NOT isnan(v_Monetary) AND v_Monetary >= 0, false) THEN 'Monetary' END, CASE WHEN NOT coalesce(v_NegativeCount IS NOT NULL AND isfinite(v_NegativeCount) AND v_NegativeCount = floor(v_NegativeCount) AND NOT isnan(v_NegativeCount) AND v_NegativeCount >= 0, false) THEN 'NegativeCount' END, CASE WHEN NOT coalesce(v_PositiveAmountRatio IS NOT NULL AND NOT isnan(v_PositiveAmountRatio) AND v_PositiveAmountRatio >= 0 AND v_PositiveAmountRatio <= 1, false) THEN 'PositiveAmountRatio' END, CASE WHEN NOT coalesce(v_PositiveCount IS NOT NULL AND isfinite(v_PositiveCount) AND v_PositiveCount = floor(v_PositiveCount) AND NOT isnan(v_PositiveCount) AND v_PositiveCount >= 0, false) THEN 'PositiveCount' END, CASE WHEN NOT coalesce(v_Recency IS NOT NULL AND isfinite(v_Recency) AND v_Recency = floor(v_Recency) AND NOT isnan(v_Recency) AND v_Recency >= 0, false) THEN 'Recency' END, CASE WHEN NOT coalesce(v_StdAmount IS NOT NULL AND NOT isnan(v_StdAmount) AND v_StdAmount >= 0, false) THEN 'StdAmount' END, CASE WHEN NOT coalesce(v_TenureDays IS NOT NULL AND isfinite(v_TenureDays) AND v_TenureDays = floor(v_TenureDays) AND NOT isnan(v_TenureDays) AND v_TenureDays >= 0, false) THEN 'TenureDays' END, CASE WHEN NOT coalesce(v_TotalAmount IS NOT NULL, false) THEN 'TotalAmount' END, CASE WHEN NOT coalesce(v_TotalTransactions IS NOT NULL AND NOT isnan(v_TotalTransactions) AND v_TotalTransactions >= 0, false) THEN 'TotalTransactions' END, CASE WHEN NOT coalesce(v_TotalValue IS NOT NULL AND NOT isnan(v_TotalValue) AND v_TotalValue >= 0, false) THEN 'TotalValue' END, CASE WHEN NOT coalesce(v_TransactionVelocity IS NOT NULL AND NOT isnan(v_TransactionVelocity) AND v_TransactionVelocity >= 0, false) THEN 'TransactionVelocity' END, CASE WHEN NOT coalesce(v_UniqueBatches IS NOT NULL AND isfinite(v_UniqueBatches) AND v_UniqueBatches = floor(v_UniqueBatches) AND NOT isnan(v_UniqueBatches) AND v_UniqueBatches >= 1, false) THEN 'UniqueBatches' END, CASE WHEN NOT coalesce(v_UniqueCategories IS NOT NULL AND isfinite(v_UniqueCategories) AND v_UniqueCategories = floor(v_UniqueCategories) AND NOT isnan(v_UniqueCategories) AND v_UniqueCategories >= 1, false) THEN 'UniqueCategories' END, CASE WHEN NOT coalesce(v_UniqueChannels IS NOT NULL AND isfinite(v_UniqueChannels) AND v_UniqueChannels = floor(v_UniqueChannels) AND NOT isnan(v_UniqueChannels) AND v_UniqueChannels >= 1, false) THEN 'UniqueChannels' END, CASE WHEN NOT coalesce(v_UniqueProducts IS NOT NULL AND isfinite(v_UniqueProducts) AND v_UniqueProducts = floor(v_UniqueProducts) AND NOT isnan(v_UniqueProducts) AND v_UniqueProducts >= 1, false) THEN 'UniqueProducts' END, CASE WHEN NOT coalesce(v_UniqueProviders IS NOT NULL AND isfinite(v_UniqueProviders) AND v_UniqueProviders = floor(v_UniqueProviders) AND NOT isnan(v_UniqueProviders) AND v_UniqueProviders >= 1, false) THEN 'UniqueProviders' END], lambda e: e IS NOT NULL) END AS errors FROM v)
SELECT request_id, customer_id, len(errors) = 0 AS is_valid, errors,
  CASE WHEN len(errors) = 0 THEN CAST(v_TotalTransactions AS DOUBLE) END AS TotalTransactions, CASE WHEN len(errors) = 0 THEN CAST(v_UniqueBatches AS BIGINT) END AS UniqueBatches, CASE WHEN len(errors) = 0 THEN CAST(v_TotalAmount AS DOUBLE) END AS TotalAmount, CASE WHEN len(errors) = 0 THEN CAST(v_AvgAmount AS DOUBLE) END AS AvgAmount, CASE WHEN len(errors) = 0 THEN CAST(v_StdAmount AS DOUBLE) END AS StdAmount, CASE WHEN len(errors) = 0 THEN CAST(v_MaxAmount AS DOUBLE) END AS MaxAmount, CASE WHEN len(errors) = 0 THEN CAST(v_MinAmount AS DOUBLE) END AS MinAmount, CASE WHEN len(errors) = 0 THEN CAST(v_MedianAmount AS DOUBLE) END AS MedianAmount, CASE WHEN len(errors) = 0 THEN CAST(v_TotalValue AS DOUBLE) END AS TotalValue, CASE WHEN len(errors) = 0 THEN CAST(v_AvgValue AS DOUBLE) END AS AvgValue, CASE WHEN len(errors) = 0 THEN CAST(v_MaxValue AS DOUBLE) END AS MaxValue, CASE WHEN len(errors) = 0 THEN CAST(v_UniqueProducts AS BIGINT) END AS UniqueProducts, CASE WHEN len(errors) = 0 THEN CAST(v_UniqueCategories AS BIGINT) END AS UniqueCategories, CASE WHEN len(errors) = 0 THEN CAST(v_UniqueProviders AS BIGINT) END AS UniqueProviders, CASE WHEN len(errors) = 0 THEN CAST(v_UniqueChannels AS BIGINT) END AS UniqueChannels, CASE WHEN len(errors) = 0 THEN CAST(v_FraudCount AS BIGINT) END AS FraudCount, CASE WHEN len(errors) = 0 THEN CAST(v_PositiveCount AS BIGINT) END AS PositiveCount, CASE WHEN len(errors) = 0 THEN CAST(v_NegativeCount AS BIGINT) END AS NegativeCount, CASE WHEN len(errors) = 0 THEN CAST(v_FraudRate AS DOUBLE) END AS FraudRate, CASE WHEN len(errors) = 0 THEN CAST(v_PositiveAmountRatio AS DOUBLE) END AS PositiveAmountRatio, CASE WHEN len(errors) = 0 THEN CAST(v_TenureDays AS BIGINT) END AS TenureDays, CASE WHEN len(errors) = 0 THEN CAST(v_TransactionVelocity AS DOUBLE) END AS TransactionVelocity, CASE WHEN len(errors) = 0 THEN CAST(v_Recency AS BIGINT) END AS Recency, CASE WHEN len(errors) = 0 THEN CAST(v_Frequency AS BIGINT) END AS Frequency, CASE WHEN len(errors) = 0 THEN CAST(v_Monetary AS DOUBLE) END AS Monetary
FROM e
