-- The customer feature table over the whole transactions table.
SELECT * FROM {{customer_features}} f
