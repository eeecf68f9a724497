SELECT c.code_insee, c.nom_commune, count(*) AS n_rows, count(DISTINCT p.id_station_itinerance) AS n_stations FROM irve_points p JOIN communes c ON regexp_replace(p.code_insee_commune, '^\s+|\s+$', '', 'g') = c.code_insee GROUP BY 1, 2 ORDER BY 3 DESC, 1
