WITH f AS (SELECT DISTINCT (CASE WHEN regexp_matches(regexp_replace(consolidated_longitude, '^\s+|\s+$', '', 'g'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN TRY_CAST(regexp_replace(consolidated_longitude, '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS lon, (CASE WHEN regexp_matches(regexp_replace(consolidated_latitude, '^\s+|\s+$', '', 'g'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN TRY_CAST(regexp_replace(consolidated_latitude, '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS lat FROM irve_points
  WHERE (CASE WHEN regexp_matches(replace(regexp_replace(puissance_nominale, '^\s+|\s+$', '', 'g'), ',', '.'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN TRY_CAST(replace(regexp_replace(puissance_nominale, '^\s+|\s+$', '', 'g'), ',', '.') AS DOUBLE) END) >= 50 AND (CASE WHEN regexp_matches(regexp_replace(consolidated_longitude, '^\s+|\s+$', '', 'g'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN TRY_CAST(regexp_replace(consolidated_longitude, '^\s+|\s+$', '', 'g') AS DOUBLE) END) IS NOT NULL AND (CASE WHEN regexp_matches(regexp_replace(consolidated_latitude, '^\s+|\s+$', '', 'g'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN TRY_CAST(regexp_replace(consolidated_latitude, '^\s+|\s+$', '', 'g') AS DOUBLE) END) IS NOT NULL)
SELECT c.code_insee, min((2 * 6371.0 * asin(least(1, sqrt(pow(sin(radians(f.lat - c.latitude) / 2), 2) + cos(radians(c.latitude)) * cos(radians(f.lat)) * pow(sin(radians(f.lon - c.longitude) / 2), 2)))))) AS nearest_km FROM communes c LEFT JOIN f ON true GROUP BY 1
