SELECT code_departement, CAST(rank AS INTEGER) AS rank, operator_key, n_rows FROM (
  SELECT *, row_number() OVER (PARTITION BY code_departement ORDER BY n_rows DESC, operator_key) AS rank FROM (
    SELECT c.code_departement, NULLIF(lower(trim(regexp_replace(p.nom_operateur, '\s+', ' ', 'g'))), '') AS operator_key, count(*) AS n_rows
    FROM irve_points p JOIN communes c ON regexp_replace(p.code_insee_commune, '^\s+|\s+$', '', 'g') = c.code_insee WHERE NULLIF(lower(trim(regexp_replace(p.nom_operateur, '\s+', ' ', 'g'))), '') IS NOT NULL GROUP BY 1, 2))
WHERE rank <= 3
