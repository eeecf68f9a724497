SELECT 'date_mise_en_service' AS column_name, count(*) FILTER (WHERE regexp_matches("date_mise_en_service", '^000[0-9]')) AS bad_count FROM irve_points
UNION ALL
SELECT 'date_maj' AS column_name, count(*) FILTER (WHERE regexp_matches("date_maj", '^000[0-9]')) AS bad_count FROM irve_points
UNION ALL
SELECT 'consolidated_longitude' AS column_name, count(*) FILTER (WHERE regexp_matches("consolidated_longitude", '^000[0-9]')) AS bad_count FROM irve_points
UNION ALL
SELECT 'consolidated_latitude' AS column_name, count(*) FILTER (WHERE regexp_matches("consolidated_latitude", '^000[0-9]')) AS bad_count FROM irve_points
UNION ALL
SELECT 'consolidated_code_postal' AS column_name, count(*) FILTER (WHERE regexp_matches("consolidated_code_postal", '^000[0-9]')) AS bad_count FROM irve_points
UNION ALL
SELECT 'consolidated_commune' AS column_name, count(*) FILTER (WHERE regexp_matches("consolidated_commune", '^000[0-9]')) AS bad_count FROM irve_points
UNION ALL
SELECT 'consolidated_is_lon_lat_correct' AS column_name, count(*) FILTER (WHERE regexp_matches("consolidated_is_lon_lat_correct", '^000[0-9]')) AS bad_count FROM irve_points
UNION ALL
SELECT 'consolidated_is_code_insee_verified' AS column_name, count(*) FILTER (WHERE regexp_matches("consolidated_is_code_insee_verified", '^000[0-9]')) AS bad_count FROM irve_points
