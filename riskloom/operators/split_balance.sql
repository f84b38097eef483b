-- Customers and share of each label inside the train and test splits.
WITH s AS {{stratified_split}}
SELECT split, is_high_risk, count(*) AS customers, count(*) / sum(count(*)) OVER (PARTITION BY split) AS share
FROM s GROUP BY split, is_high_risk ORDER BY split DESC, is_high_risk
