-- Features of labelled customers and of accepted requests, spread over the customers' deciles.
WITH trained AS (
  SELECT feature, CASE WHEN isnan(value) THEN NULL ELSE value END AS value
  FROM (SELECT * FROM (SELECT COLUMNS(* EXCLUDE (CustomerId, Cluster, is_high_risk))::DOUBLE FROM labelled_customers WHERE is_high_risk IS NOT NULL)
        UNPIVOT INCLUDE NULLS (value FOR feature IN (*)))),
requested AS (
  SELECT feature, CASE WHEN isnan(value) THEN NULL ELSE value END AS value
  FROM (SELECT * FROM (SELECT COLUMNS(* EXCLUDE (request_id, customer_id, is_valid, errors))::DOUBLE FROM {{validate_features}} WHERE is_valid)
        UNPIVOT INCLUDE NULLS (value FOR feature IN (*)))),
ranked AS (
  SELECT feature, value, count(*) OVER (PARTITION BY feature ORDER BY value) AS upto, count(*) OVER (PARTITION BY feature) AS n
  FROM trained WHERE value IS NOT NULL),
edges AS (SELECT DISTINCT feature, min(value) AS edge FROM ranked, range(1, 10) AS d(k) WHERE 10 * upto >= k * n GROUP BY feature, k),
features AS (SELECT DISTINCT feature FROM trained),
bins AS (
  SELECT feature, 0 AS bin, NULL::DOUBLE AS lower, NULL::DOUBLE AS upper FROM features
  UNION ALL
  SELECT feature, row_number() OVER w, lag(edge) OVER w, edge
  FROM (SELECT feature, edge FROM edges UNION ALL SELECT feature, NULL FROM features)
  WINDOW w AS (PARTITION BY feature ORDER BY edge NULLS LAST)),
counts AS (
  SELECT b.*,
    (SELECT count(*) FROM trained t WHERE t.feature = b.feature AND CASE WHEN b.bin = 0 THEN t.value IS NULL ELSE t.value > coalesce(b.lower, '-infinity'::DOUBLE) AND (b.upper IS NULL OR t.value <= b.upper) END) AS trained_count,
    (SELECT count(*) FROM requested r WHERE r.feature = b.feature AND CASE WHEN b.bin = 0 THEN r.value IS NULL ELSE r.value > coalesce(b.lower, '-infinity'::DOUBLE) AND (b.upper IS NULL OR r.value <= b.upper) END) AS requested_count
  FROM bins b),
shares AS (
  SELECT *, trained_count / sum(trained_count) OVER (PARTITION BY feature) AS trained_share,
    requested_count / sum(requested_count) OVER (PARTITION BY feature) AS requested_share
  FROM counts)
SELECT *, sum(abs(trained_share - requested_share)) OVER (PARTITION BY feature) / 2 AS distance FROM shares
