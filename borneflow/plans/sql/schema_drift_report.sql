WITH n AS (
  SELECT column_name, CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'BIGINT' THEN 'bigint' ELSE lower(data_type) END AS t, CAST(ordinal_position AS INTEGER) AS pos FROM information_schema.columns WHERE table_name = 'irve_points'
), p AS (
  SELECT column_name, CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'BIGINT' THEN 'bigint' ELSE lower(data_type) END AS t FROM information_schema.columns WHERE table_name = 'paris_points'
  UNION ALL SELECT 'consolidated_commune', 'string'
)
SELECT coalesce(n.column_name, p.column_name) AS column_name, n.t AS national_type, p.t AS paris_type,
  CASE WHEN n.t IS NULL THEN 'paris_only' WHEN p.t IS NULL THEN 'national_only' WHEN n.t = p.t THEN 'same' ELSE 'cast' END AS status,
  n.pos AS position
FROM n FULL OUTER JOIN p ON n.column_name = p.column_name
