-- Requests per failing rule (a field name, or body), most frequent first.
SELECT reason, count(DISTINCT request_id) AS requests
FROM (SELECT request_id, unnest(errors) AS reason FROM {{validate_features}} v WHERE NOT is_valid)
GROUP BY reason ORDER BY requests DESC, reason
