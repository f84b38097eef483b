-- Rows per distinct value of the four categorical columns, commonest first.
WITH long AS (
SELECT 'ProductCategory' AS "column", CAST(ProductCategory AS VARCHAR) AS value FROM transactions
  UNION ALL SELECT 'ChannelId' AS "column", CAST(ChannelId AS VARCHAR) AS value FROM transactions
  UNION ALL SELECT 'ProviderId' AS "column", CAST(ProviderId AS VARCHAR) AS value FROM transactions
  UNION ALL SELECT 'PricingStrategy' AS "column", CAST(PricingStrategy AS VARCHAR) AS value FROM transactions)
SELECT * FROM (SELECT "column", value, count(*) AS count FROM long WHERE value IS NOT NULL GROUP BY ALL)
ORDER BY CASE "column" WHEN 'ProductCategory' THEN 0 WHEN 'ChannelId' THEN 1 WHEN 'ProviderId' THEN 2 WHEN 'PricingStrategy' THEN 3 END, count DESC, value
