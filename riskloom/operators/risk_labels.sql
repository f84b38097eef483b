-- Each customer labelled 1 in the riskiest stored cluster, 0 in others, null without cluster.
SELECT l.CustomerId, l.Cluster,
  CAST(CASE WHEN l.Cluster IS NULL THEN NULL WHEN l.Cluster = r.Cluster THEN 1 ELSE 0 END AS INTEGER) AS is_high_risk
FROM labelled_customers l, (SELECT Cluster FROM {{riskiest_cluster}} x) r
