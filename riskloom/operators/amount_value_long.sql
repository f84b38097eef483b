-- Non-null Amount (NaN read as null) and Value as (column, value) rows.
SELECT 'Amount' AS "column", amt AS value FROM {{typed_transactions}} t WHERE amt IS NOT NULL
UNION ALL
SELECT 'Value' AS "column", CAST(Value AS DOUBLE) AS value FROM transactions WHERE Value IS NOT NULL
