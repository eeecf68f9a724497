SELECT * , power_kw / 1000 AS kw_if_watts FROM (
  SELECT 'national' AS feed, id_pdc_itinerance, (CASE WHEN regexp_matches(replace(regexp_replace(puissance_nominale, '^\s+|\s+$', '', 'g'), ',', '.'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN TRY_CAST(replace(regexp_replace(puissance_nominale, '^\s+|\s+$', '', 'g'), ',', '.') AS DOUBLE) END) AS power_kw FROM irve_points
  UNION ALL SELECT 'paris', id_pdc_itinerance, puissance_nominale FROM paris_points) WHERE power_kw >= 1000
