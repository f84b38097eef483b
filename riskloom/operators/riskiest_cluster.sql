-- The stored cluster with the highest risk score, the lowest id on a tie.
SELECT Cluster, AvgRecency - 10 * AvgLogFreq - 5 * AvgLogMon AS RiskScore FROM {{cluster_profile}} p
ORDER BY RiskScore DESC NULLS LAST, Cluster LIMIT 1
