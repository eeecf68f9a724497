SELECT c.code_departement, count(*) AS n_rows,
  count(*) FILTER (WHERE coalesce(lower(regexp_replace(p.prise_type_2, '^\s+|\s+$', '', 'g')) IN ('true', '1'), false)) AS n_type_2, count(*) FILTER (WHERE coalesce(lower(regexp_replace(p.prise_type_combo_ccs, '^\s+|\s+$', '', 'g')) IN ('true', '1'), false)) AS n_combo_ccs,
  count(*) FILTER (WHERE coalesce(lower(regexp_replace(p.prise_type_chademo, '^\s+|\s+$', '', 'g')) IN ('true', '1'), false)) AS n_chademo, count(*) FILTER (WHERE coalesce(lower(regexp_replace(p.prise_type_ef, '^\s+|\s+$', '', 'g')) IN ('true', '1'), false)) AS n_ef
FROM irve_points p JOIN communes c ON regexp_replace(p.code_insee_commune, '^\s+|\s+$', '', 'g') = c.code_insee GROUP BY 1
