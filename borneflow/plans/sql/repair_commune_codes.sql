WITH p AS (
  SELECT *, row_number() OVER () AS rid, regexp_replace(code_insee_commune, '^\s+|\s+$', '', 'g') AS code,
    CASE WHEN regexp_matches(regexp_replace(consolidated_longitude, '^\s+|\s+$', '', 'g'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN TRY_CAST(regexp_replace(consolidated_longitude, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS lon,
    CASE WHEN regexp_matches(regexp_replace(consolidated_latitude, '^\s+|\s+$', '', 'g'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN TRY_CAST(regexp_replace(consolidated_latitude, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS lat
  FROM irve_points),
named AS (
  SELECT code_postal, NULLIF(trim(regexp_replace(lower(strip_accents(nom_commune)), '\s+', ' ', 'g')), '') AS name_key, min(code_insee) AS code
  FROM communes GROUP BY ALL HAVING count(*) = 1),
known AS (
  SELECT p.*, g.code_insee AS given, z.code_insee AS zero, named.code AS by_name
  FROM p LEFT JOIN communes AS g ON g.code_insee = p.code
    LEFT JOIN communes AS z ON z.code_insee = '0' || p.code
    LEFT JOIN named ON named.code_postal = regexp_replace(consolidated_code_postal, '^\s+|\s+$', '', 'g')
      AND named.name_key = NULLIF(trim(regexp_replace(lower(strip_accents(consolidated_commune)), '\s+', ' ', 'g')), '')),
near AS (
  SELECT rid, code_insee, row_number() OVER (PARTITION BY rid ORDER BY 2 * 6371000.0 * asin(least(1, sqrt(
      pow(sin(radians(latitude - lat) / 2), 2)
      + cos(radians(lat)) * cos(radians(latitude)) * pow(sin(radians(longitude - lon) / 2), 2)))), code_insee) AS place
  FROM known, communes
  WHERE given IS NULL AND zero IS NULL AND by_name IS NULL AND isfinite(lon) AND isfinite(lat))
SELECT known.* EXCLUDE (rid, code, lon, lat, given, zero, by_name),
  coalesce(given, zero, by_name, near.code_insee) AS repaired_code,
  CASE WHEN given IS NOT NULL THEN 'given' WHEN zero IS NOT NULL THEN 'zero' WHEN by_name IS NOT NULL THEN 'name'
    WHEN near.code_insee IS NOT NULL THEN 'nearest' ELSE 'none' END AS rule
FROM known LEFT JOIN near ON near.rid = known.rid AND place = 1
