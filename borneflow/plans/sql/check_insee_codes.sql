SELECT code_insee_commune,
  CASE WHEN code_insee_commune IS NULL OR regexp_replace(code_insee_commune, '^\s+|\s+$', '', 'g') = '' THEN 'missing'
       WHEN regexp_replace(code_insee_commune, '^\s+|\s+$', '', 'g') IN (SELECT code_insee FROM communes) THEN 'valid'
       WHEN regexp_replace(code_insee_commune, '^\s+|\s+$', '', 'g') IN (SELECT code_postal FROM communes) THEN 'postal_code'
       ELSE 'unknown' END AS status,
  count(*) AS n_rows
FROM irve_points GROUP BY code_insee_commune
