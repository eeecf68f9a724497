SELECT NULLIF(lower(trim(regexp_replace(nom_operateur, '\s+', ' ', 'g'))), '') AS operator_key, count(*) AS n_rows, count(DISTINCT id_station_itinerance) AS n_stations FROM irve_points GROUP BY 1
