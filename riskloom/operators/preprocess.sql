-- Median-imputed then standardised Amount and Value; mode-imputed one-hot ChannelId and PricingStrategy.
WITH t AS (SELECT TransactionId, CASE WHEN isnan(Amount) THEN NULL ELSE Amount END AS a, CAST(Value AS DOUBLE) AS v, ChannelId, PricingStrategy FROM transactions),
i AS (SELECT TransactionId,
  coalesce(a, (SELECT quantile_cont(a, 0.5) FROM t)) AS a, coalesce(v, (SELECT quantile_cont(v, 0.5) FROM t)) AS v,
  coalesce(ChannelId, (SELECT ChannelId FROM t WHERE ChannelId IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)) AS ch,
  coalesce(PricingStrategy, (SELECT PricingStrategy FROM t WHERE PricingStrategy IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)) AS ps FROM t),
s AS (SELECT avg(a) AS ma, stddev_pop(a) AS sa, avg(v) AS mv, stddev_pop(v) AS sv FROM i)
SELECT TransactionId, (a - ma) / CASE WHEN sa IS NULL OR sa = 0 THEN 1.0 ELSE sa END AS Amount, (v - mv) / CASE WHEN sv IS NULL OR sv = 0 THEN 1.0 ELSE sv END AS Value, CAST(ch = 'ChannelId_1' AS DOUBLE) AS ChannelId_1, CAST(ch = 'ChannelId_2' AS DOUBLE) AS ChannelId_2, CAST(ch = 'ChannelId_3' AS DOUBLE) AS ChannelId_3, CAST(ch = 'ChannelId_5' AS DOUBLE) AS ChannelId_5, CAST(ps = 0 AS DOUBLE) AS PricingStrategy_0, CAST(ps = 1 AS DOUBLE) AS PricingStrategy_1, CAST(ps = 2 AS DOUBLE) AS PricingStrategy_2, CAST(ps = 4 AS DOUBLE) AS PricingStrategy_4 FROM i, s
