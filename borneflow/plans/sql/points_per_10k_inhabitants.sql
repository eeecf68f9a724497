WITH pop AS (SELECT code_departement, sum(population) AS population FROM communes GROUP BY 1),
pts AS (SELECT c.code_departement, count(DISTINCT p.id_pdc_itinerance) AS n_points FROM irve_points p JOIN communes c ON regexp_replace(p.code_insee_commune, '^\s+|\s+$', '', 'g') = c.code_insee
  WHERE p.id_pdc_itinerance <> 'Non concerné' GROUP BY 1)
SELECT pop.code_departement, coalesce(pts.n_points, 0) AS n_points, CAST(pop.population AS BIGINT) AS population,
  coalesce(pts.n_points, 0) * 10000.0 / pop.population AS per_10k
FROM pop LEFT JOIN pts ON pts.code_departement = pop.code_departement
