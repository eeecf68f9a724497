WITH p AS (
  SELECT DISTINCT TRY_CAST(trim(consolidated_longitude) AS DOUBLE) AS lon, TRY_CAST(trim(consolidated_latitude) AS DOUBLE) AS lat
  FROM irve_points
)
SELECT code_insee, nom_commune, code_departement, population FROM communes c
WHERE population > 2000 AND NOT EXISTS (
  SELECT 1 FROM p WHERE isfinite(lon) AND isfinite(lat) AND 2 * 6371.0 * asin(least(1, sqrt(pow(sin(radians(p.lat - c.latitude) / 2), 2)
    + cos(radians(c.latitude)) * cos(radians(p.lat)) * pow(sin(radians(p.lon - c.longitude) / 2), 2)))) <= 1
)
