SELECT c.code_departement, count(*) AS n_rows, count(DISTINCT p.id_station_itinerance) AS n_stations, count(DISTINCT c.code_insee) AS n_communes FROM irve_points p JOIN communes c ON regexp_replace(p.code_insee_commune, '^\s+|\s+$', '', 'g') = c.code_insee GROUP BY 1
