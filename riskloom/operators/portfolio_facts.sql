-- Headline counts and shares over the whole table.
WITH a AS (
  SELECT count(DISTINCT CustomerId) AS customers, count(DISTINCT TransactionId) AS transactions, count(*) AS n,
    CAST(coalesce(sum(FraudResult), 0) AS BIGINT) AS fraud_count, count(FraudResult) AS known,
    count(*) FILTER (WHERE amt > 0) AS debit_count, count(*) FILTER (WHERE amt < 0) AS credit_count
  FROM {{typed_transactions}} t)
SELECT customers, transactions, n AS "rows", n / customers AS rows_per_customer, fraud_count,
  fraud_count / known AS fraud_share, debit_count, debit_count / n AS debit_share,
  credit_count, credit_count / n AS credit_share
FROM a
