SELECT CAST(ordinal_position AS INTEGER) AS position, column_name, CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'BIGINT' THEN 'bigint' ELSE lower(data_type) END AS data_type,
  (SELECT count(*) FROM irve_points) AS n_rows,
  CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = 'irve_points') AS INTEGER) AS n_columns
FROM information_schema.columns WHERE table_name = 'irve_points'
