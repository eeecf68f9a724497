SELECT CAST(floor(lon * 10) AS INTEGER) AS cell_x, CAST(floor(lat * 10) AS INTEGER) AS cell_y, count(*) AS n_rows, count(DISTINCT id_station_itinerance) AS n_stations
FROM (SELECT id_station_itinerance, (CASE WHEN regexp_matches(regexp_replace(string_split_regex(replace(replace(coordonneesXY, '[', ''), ']', ''), ',\s*')[1], '^\s+|\s+$', '', 'g'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN TRY_CAST(regexp_replace(string_split_regex(replace(replace(coordonneesXY, '[', ''), ']', ''), ',\s*')[1], '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS lon, (CASE WHEN regexp_matches(regexp_replace(string_split_regex(replace(replace(coordonneesXY, '[', ''), ']', ''), ',\s*')[2], '^\s+|\s+$', '', 'g'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN TRY_CAST(regexp_replace(string_split_regex(replace(replace(coordonneesXY, '[', ''), ']', ''), ',\s*')[2], '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS lat FROM irve_points) WHERE lon IS NOT NULL AND lat IS NOT NULL GROUP BY 1, 2
