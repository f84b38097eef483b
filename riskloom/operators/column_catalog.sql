-- Transaction columns against the data dictionary, matched exactly by name.
WITH cols AS (
  SELECT column_name,
    CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'BIGINT' THEN 'bigint'
      WHEN 'DOUBLE' THEN 'double' ELSE lower(data_type) END AS data_type
  FROM information_schema.columns WHERE table_name = 'transactions')
SELECT coalesce(c.column_name, d.column_name) AS column_name, c.data_type, d.definition,
  c.column_name IS NOT NULL AS in_table, d.column_name IS NOT NULL AS documented
FROM cols c FULL OUTER JOIN column_dictionary d ON c.column_name = d.column_name
