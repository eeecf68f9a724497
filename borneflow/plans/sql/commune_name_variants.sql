SELECT consolidated_commune, name_key, n_rows,
  row_number() OVER (PARTITION BY name_key ORDER BY n_rows DESC, consolidated_commune ASC NULLS LAST) = 1 AS is_main
FROM (SELECT consolidated_commune, NULLIF(trim(regexp_replace(lower(strip_accents(consolidated_commune)), '\s+', ' ', 'g')), '') AS name_key, count(*) AS n_rows FROM irve_points GROUP BY 1, 2)
