-- Customers and share of each non-null risk label.
SELECT is_high_risk, count(*) AS customers, count(*) / sum(count(*)) OVER () AS share
FROM labelled_customers WHERE is_high_risk IS NOT NULL GROUP BY is_high_risk ORDER BY is_high_risk
