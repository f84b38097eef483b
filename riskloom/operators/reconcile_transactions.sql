-- Versions of each transaction; one version stands for all its deliveries, several contradict each other.
WITH t AS (SELECT * REPLACE (CASE WHEN isnan(Amount) THEN NULL ELSE Amount + 0.0 END AS Amount) FROM transactions),
v AS (SELECT *, count(*) AS deliveries FROM t WHERE TransactionId IS NOT NULL GROUP BY ALL)
SELECT * FROM v QUALIFY count(*) OVER (PARTITION BY TransactionId) = 1
UNION ALL SELECT *, 1 FROM t WHERE TransactionId IS NULL
