WITH r AS (
  SELECT row_number() OVER () AS rid, id_pdc_itinerance, (CASE WHEN regexp_matches(regexp_replace(string_split_regex(replace(replace(coordonneesXY, '[', ''), ']', ''), ',\s*')[1], '^\s+|\s+$', '', 'g'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN TRY_CAST(regexp_replace(string_split_regex(replace(replace(coordonneesXY, '[', ''), ']', ''), ',\s*')[1], '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS lon, (CASE WHEN regexp_matches(regexp_replace(string_split_regex(replace(replace(coordonneesXY, '[', ''), ']', ''), ',\s*')[2], '^\s+|\s+$', '', 'g'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN TRY_CAST(regexp_replace(string_split_regex(replace(replace(coordonneesXY, '[', ''), ']', ''), ',\s*')[2], '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS lat FROM irve_points
  WHERE consolidated_commune IS NULL OR regexp_replace(consolidated_commune, '^\s+|\s+$', '', 'g') = ''),
d AS (SELECT rid, id_pdc_itinerance, lon, lat, code_insee, nom_commune, (2 * 6371.0 * asin(least(1, sqrt(pow(sin(radians(latitude - lat) / 2), 2) + cos(radians(lat)) * cos(radians(latitude)) * pow(sin(radians(longitude - lon) / 2), 2))))) AS distance_km
  FROM r, communes WHERE lon IS NOT NULL AND lat IS NOT NULL)
SELECT id_pdc_itinerance, lon, lat, code_insee, nom_commune, distance_km FROM (
  SELECT *, row_number() OVER (PARTITION BY rid ORDER BY distance_km, code_insee) AS k FROM d) WHERE k = 1
