-- Earliest and latest time, whole days between, rows with and without time.
SELECT min(ts) AS earliest, max(ts) AS latest,
  CAST(floor((epoch_us(max(ts)) - epoch_us(min(ts))) / 86400000000.0) AS BIGINT) AS span_days,
  count(ts) AS rows_with_time, count(*) FILTER (WHERE ts IS NULL) AS rows_without_time
FROM {{typed_transactions}} t
