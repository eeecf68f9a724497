SELECT NULLIF(trim(regexp_replace(lower(strip_accents(consolidated_commune)), '\s+', ' ', 'g')), '') AS name_key, count(*) AS n_rows, count(DISTINCT consolidated_commune) AS n_spellings FROM irve_points GROUP BY 1
