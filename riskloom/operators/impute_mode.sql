-- Missing ProductCategory and PricingStrategy filled with the most frequent value, smallest on ties.
SELECT TransactionId,
  coalesce(ProductCategory, (SELECT ProductCategory FROM transactions WHERE ProductCategory IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)) AS ProductCategory,
  coalesce(PricingStrategy, (SELECT PricingStrategy FROM transactions WHERE PricingStrategy IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)) AS PricingStrategy
FROM transactions
