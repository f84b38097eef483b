-- RFM with log frequency and monetary value, robust-scaled over customers with a Recency.
WITH r AS {{rfm}}, l AS (SELECT *, ln(1 + Frequency) AS LogFrequency, ln(1 + Monetary) AS LogMonetary FROM r),
s AS (SELECT quantile_cont(Recency, 0.5) AS mr, quantile_cont(Recency, 0.75) - quantile_cont(Recency, 0.25) AS rr,
  quantile_cont(LogFrequency, 0.5) AS mf, quantile_cont(LogFrequency, 0.75) - quantile_cont(LogFrequency, 0.25) AS rf,
  quantile_cont(LogMonetary, 0.5) AS mm, quantile_cont(LogMonetary, 0.75) - quantile_cont(LogMonetary, 0.25) AS rm
  FROM l WHERE Recency IS NOT NULL)
SELECT CustomerId, Recency, Frequency, Monetary, LogFrequency, LogMonetary,
  CASE WHEN Recency IS NOT NULL THEN (Recency - mr) / CASE WHEN rr IS NULL OR rr = 0 THEN 1.0 ELSE rr END END AS ScaledRecency,
  CASE WHEN Recency IS NOT NULL THEN (LogFrequency - mf) / CASE WHEN rf IS NULL OR rf = 0 THEN 1.0 ELSE rf END END AS ScaledLogFrequency,
  CASE WHEN Recency IS NOT NULL THEN (LogMonetary - mm) / CASE WHEN rm IS NULL OR rm = 0 THEN 1.0 ELSE rm END END AS ScaledLogMonetary
FROM l, s
