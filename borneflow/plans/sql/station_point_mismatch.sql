SELECT * FROM (
  SELECT id_station_itinerance,
    max(CASE WHEN regexp_matches(regexp_replace(nbre_pdc, '^\s+|\s+$', '', 'g'), '^\d+$') THEN TRY_CAST(regexp_replace(nbre_pdc, '^\s+|\s+$', '', 'g') AS INTEGER) END) AS declared,
    count(DISTINCT id_pdc_itinerance) AS n_listed
  FROM irve_points WHERE id_station_itinerance IS NOT NULL GROUP BY 1)
WHERE declared IS NULL OR declared <> n_listed
