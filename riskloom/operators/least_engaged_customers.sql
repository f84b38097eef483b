-- Features and RFM of every customer, longest since last seen first.
SELECT f.*, r.Recency, r.Frequency, r.Monetary
FROM {{customer_features}} f JOIN {{rfm}} r USING (CustomerId)
ORDER BY r.Recency DESC NULLS LAST, f.CustomerId
