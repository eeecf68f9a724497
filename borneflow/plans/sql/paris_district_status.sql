SELECT arrondissement, lower(trim(statut_pdc)) AS status, count(*) AS n_rows, sum(puissance_nominale) AS total_kw FROM paris_points GROUP BY 1, 2
