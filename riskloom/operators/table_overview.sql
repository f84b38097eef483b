-- One row per transaction column: position, name, type name, and the table's shape.
SELECT CAST(ordinal_position AS INTEGER) AS position, column_name,
  CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'BIGINT' THEN 'bigint'
    WHEN 'DOUBLE' THEN 'double' ELSE lower(data_type) END AS data_type,
  (SELECT count(*) FROM transactions) AS "rows",
  CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = 'transactions') AS INTEGER) AS columns
FROM information_schema.columns WHERE table_name = 'transactions' ORDER BY ordinal_position
