SELECT NULLIF(lower(trim(regexp_replace(nom_operateur, '\s+', ' ', 'g'))), '') AS operator_key, count(*) AS n_rows,
  avg(CASE WHEN (id_pdc_itinerance IS NULL OR regexp_replace(id_pdc_itinerance, '^\s+|\s+$', '', 'g') = '' OR lower(id_pdc_itinerance) = 'non concerné') THEN 0.0 ELSE 1.0 END) AS ok_id,
  avg(CASE WHEN ((CASE WHEN regexp_matches(regexp_replace(string_split_regex(replace(replace(coordonneesXY, '[', ''), ']', ''), ',\s*')[1], '^\s+|\s+$', '', 'g'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN TRY_CAST(regexp_replace(string_split_regex(replace(replace(coordonneesXY, '[', ''), ']', ''), ',\s*')[1], '^\s+|\s+$', '', 'g') AS DOUBLE) END) IS NULL OR (CASE WHEN regexp_matches(regexp_replace(string_split_regex(replace(replace(coordonneesXY, '[', ''), ']', ''), ',\s*')[2], '^\s+|\s+$', '', 'g'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN TRY_CAST(regexp_replace(string_split_regex(replace(replace(coordonneesXY, '[', ''), ']', ''), ',\s*')[2], '^\s+|\s+$', '', 'g') AS DOUBLE) END) IS NULL) THEN 0.0 ELSE 1.0 END) AS ok_coordinates,
  avg(CASE WHEN ((CASE WHEN (CASE WHEN regexp_matches(replace(regexp_replace(puissance_nominale, '^\s+|\s+$', '', 'g'), ',', '.'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN TRY_CAST(replace(regexp_replace(puissance_nominale, '^\s+|\s+$', '', 'g'), ',', '.') AS DOUBLE) END) > 0 THEN (CASE WHEN regexp_matches(replace(regexp_replace(puissance_nominale, '^\s+|\s+$', '', 'g'), ',', '.'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN TRY_CAST(replace(regexp_replace(puissance_nominale, '^\s+|\s+$', '', 'g'), ',', '.') AS DOUBLE) END) END) IS NULL) THEN 0.0 ELSE 1.0 END) AS ok_power,
  avg(CASE WHEN (date_mise_en_service IS NOT NULL AND (regexp_matches(date_mise_en_service, '^000[0-9]') OR (CASE WHEN regexp_matches(date_mise_en_service, '^\s*(\d{1,4})-(\d{1,2})-(\d{1,2})') THEN TRY_CAST(lpad(regexp_extract(date_mise_en_service, '^\s*(\d{1,4})-(\d{1,2})-(\d{1,2})', 1), 4, '0') || '-' || lpad(regexp_extract(date_mise_en_service, '^\s*(\d{1,4})-(\d{1,2})-(\d{1,2})', 2), 2, '0') || '-' || lpad(regexp_extract(date_mise_en_service, '^\s*(\d{1,4})-(\d{1,2})-(\d{1,2})', 3), 2, '0') AS DATE) END) IS NULL)) THEN 0.0 ELSE 1.0 END) AS ok_date,
  avg(CASE WHEN (id_pdc_itinerance IS NULL OR regexp_replace(id_pdc_itinerance, '^\s+|\s+$', '', 'g') = '' OR lower(id_pdc_itinerance) = 'non concerné') OR ((CASE WHEN regexp_matches(regexp_replace(string_split_regex(replace(replace(coordonneesXY, '[', ''), ']', ''), ',\s*')[1], '^\s+|\s+$', '', 'g'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN TRY_CAST(regexp_replace(string_split_regex(replace(replace(coordonneesXY, '[', ''), ']', ''), ',\s*')[1], '^\s+|\s+$', '', 'g') AS DOUBLE) END) IS NULL OR (CASE WHEN regexp_matches(regexp_replace(string_split_regex(replace(replace(coordonneesXY, '[', ''), ']', ''), ',\s*')[2], '^\s+|\s+$', '', 'g'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN TRY_CAST(regexp_replace(string_split_regex(replace(replace(coordonneesXY, '[', ''), ']', ''), ',\s*')[2], '^\s+|\s+$', '', 'g') AS DOUBLE) END) IS NULL) OR ((CASE WHEN (CASE WHEN regexp_matches(replace(regexp_replace(puissance_nominale, '^\s+|\s+$', '', 'g'), ',', '.'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN TRY_CAST(replace(regexp_replace(puissance_nominale, '^\s+|\s+$', '', 'g'), ',', '.') AS DOUBLE) END) > 0 THEN (CASE WHEN regexp_matches(replace(regexp_replace(puissance_nominale, '^\s+|\s+$', '', 'g'), ',', '.'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN TRY_CAST(replace(regexp_replace(puissance_nominale, '^\s+|\s+$', '', 'g'), ',', '.') AS DOUBLE) END) END) IS NULL) OR (date_mise_en_service IS NOT NULL AND (regexp_matches(date_mise_en_service, '^000[0-9]') OR (CASE WHEN regexp_matches(date_mise_en_service, '^\s*(\d{1,4})-(\d{1,2})-(\d{1,2})') THEN TRY_CAST(lpad(regexp_extract(date_mise_en_service, '^\s*(\d{1,4})-(\d{1,2})-(\d{1,2})', 1), 4, '0') || '-' || lpad(regexp_extract(date_mise_en_service, '^\s*(\d{1,4})-(\d{1,2})-(\d{1,2})', 2), 2, '0') || '-' || lpad(regexp_extract(date_mise_en_service, '^\s*(\d{1,4})-(\d{1,2})-(\d{1,2})', 3), 2, '0') AS DATE) END) IS NULL)) THEN 0.0 ELSE 1.0 END) AS all_ok
FROM irve_points GROUP BY 1
