SELECT id_pdc_itinerance, "coordonneesXY", lon, lat, lat AS fixed_lon, lon AS fixed_lat FROM (
  SELECT id_pdc_itinerance, "coordonneesXY", (CASE WHEN regexp_matches(regexp_replace(string_split_regex(replace(replace(coordonneesXY, '[', ''), ']', ''), ',\s*')[1], '^\s+|\s+$', '', 'g'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN TRY_CAST(regexp_replace(string_split_regex(replace(replace(coordonneesXY, '[', ''), ']', ''), ',\s*')[1], '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS lon, (CASE WHEN regexp_matches(regexp_replace(string_split_regex(replace(replace(coordonneesXY, '[', ''), ']', ''), ',\s*')[2], '^\s+|\s+$', '', 'g'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN TRY_CAST(regexp_replace(string_split_regex(replace(replace(coordonneesXY, '[', ''), ']', ''), ',\s*')[2], '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS lat FROM irve_points)
WHERE lon BETWEEN 41 AND 51.5 AND lat BETWEEN -5.5 AND 10
