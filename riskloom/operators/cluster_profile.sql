-- Per stored cluster: RFM means (2 places), size, and log means.
SELECT Cluster, round_even(avg(Recency), 2) AS AvgRecency, round_even(avg(Frequency), 2) AS AvgFrequency,
  round_even(avg(Monetary), 2) AS AvgMonetary, count(*) AS CustomerCount,
  avg(ln(1 + Frequency)) AS AvgLogFreq, avg(ln(1 + Monetary)) AS AvgLogMon
FROM labelled_customers WHERE Cluster IS NOT NULL GROUP BY Cluster ORDER BY Cluster
