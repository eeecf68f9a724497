SELECT id_pdc_itinerance, sum(n) AS n_rows, count(*) AS n_versions, count(DISTINCT id_station_itinerance) AS n_stations
FROM (SELECT *, count(*) AS n FROM irve_points WHERE id_pdc_itinerance IS NOT NULL GROUP BY ALL) GROUP BY 1 HAVING sum(n) >= 2
