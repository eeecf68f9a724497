SELECT NULLIF(lower(trim(regexp_replace(nom_operateur, '\s+', ' ', 'g'))), '') AS operator_key, count(*) AS n_rows_approx FROM irve_points GROUP BY 1 ORDER BY 2 DESC, 1 ASC NULLS LAST LIMIT 10
