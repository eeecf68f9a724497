WITH n AS (SELECT DISTINCT id_pdc_itinerance AS national_id, (CASE WHEN regexp_matches(regexp_replace(string_split_regex(replace(replace(coordonneesXY, '[', ''), ']', ''), ',\s*')[1], '^\s+|\s+$', '', 'g'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN TRY_CAST(regexp_replace(string_split_regex(replace(replace(coordonneesXY, '[', ''), ']', ''), ',\s*')[1], '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS lon, (CASE WHEN regexp_matches(regexp_replace(string_split_regex(replace(replace(coordonneesXY, '[', ''), ']', ''), ',\s*')[2], '^\s+|\s+$', '', 'g'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN TRY_CAST(regexp_replace(string_split_regex(replace(replace(coordonneesXY, '[', ''), ']', ''), ',\s*')[2], '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS lat FROM irve_points),
p AS (SELECT DISTINCT id_pdc_itinerance AS paris_id, (CASE WHEN regexp_matches(regexp_replace(string_split_regex(replace(replace(coordonneesXY, '[', ''), ']', ''), ',\s*')[1], '^\s+|\s+$', '', 'g'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN TRY_CAST(regexp_replace(string_split_regex(replace(replace(coordonneesXY, '[', ''), ']', ''), ',\s*')[1], '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS lon, (CASE WHEN regexp_matches(regexp_replace(string_split_regex(replace(replace(coordonneesXY, '[', ''), ']', ''), ',\s*')[2], '^\s+|\s+$', '', 'g'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN TRY_CAST(regexp_replace(string_split_regex(replace(replace(coordonneesXY, '[', ''), ']', ''), ',\s*')[2], '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS lat FROM paris_points),
d AS (SELECT national_id, paris_id, (2 * 6371000.0 * asin(least(1, sqrt(pow(sin(radians(p.lat - n.lat) / 2), 2) + cos(radians(n.lat)) * cos(radians(p.lat)) * pow(sin(radians(p.lon - n.lon) / 2), 2))))) AS distance_m FROM n, p
  WHERE national_id IS NOT NULL AND paris_id IS NOT NULL AND national_id <> paris_id
    AND n.lon IS NOT NULL AND n.lat IS NOT NULL AND p.lon IS NOT NULL AND p.lat IS NOT NULL)
SELECT national_id, paris_id, min(distance_m) AS distance_m FROM d WHERE distance_m <= 25 GROUP BY 1, 2
