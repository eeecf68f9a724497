WITH national AS (
  SELECT upper(regexp_replace(id_pdc_itinerance, '^\s+|\s+$', '', 'g')) AS point_id, 'national' AS source, id_station_itinerance, nom_operateur,
    irve_points.consolidated_commune AS consolidated_commune, date_mise_en_service,
    CASE WHEN regexp_matches(replace(regexp_replace(CAST(puissance_nominale AS VARCHAR), '^\s+|\s+$', '', 'g'), ',', '.'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN TRY_CAST(replace(regexp_replace(CAST(puissance_nominale AS VARCHAR), '^\s+|\s+$', '', 'g'), ',', '.') AS DOUBLE) END AS power,
    CASE WHEN regexp_matches(regexp_replace(string_split_regex(translate("coordonneesXY", '[]', ''), ',\s*')[1], '^\s+|\s+$', '', 'g'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN TRY_CAST(regexp_replace(string_split_regex(translate("coordonneesXY", '[]', ''), ',\s*')[1], '^\s+|\s+$', '', 'g') AS DOUBLE) END AS lon,
    CASE WHEN regexp_matches(regexp_replace(string_split_regex(translate("coordonneesXY", '[]', ''), ',\s*')[2], '^\s+|\s+$', '', 'g'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN TRY_CAST(regexp_replace(string_split_regex(translate("coordonneesXY", '[]', ''), ',\s*')[2], '^\s+|\s+$', '', 'g') AS DOUBLE) END AS lat,
    count(*) OVER (PARTITION BY point_id) AS n,
    row_number() OVER (PARTITION BY point_id ORDER BY TRY_CAST(last_modified AS TIMESTAMPTZ) DESC NULLS LAST, "nom_amenageur" DESC NULLS LAST, "siren_amenageur" DESC NULLS LAST, "contact_amenageur" DESC NULLS LAST, "nom_operateur" DESC NULLS LAST, "contact_operateur" DESC NULLS LAST, "telephone_operateur" DESC NULLS LAST, "nom_enseigne" DESC NULLS LAST, "id_station_itinerance" DESC NULLS LAST, "id_station_local" DESC NULLS LAST, "nom_station" DESC NULLS LAST, "implantation_station" DESC NULLS LAST, "adresse_station" DESC NULLS LAST, "code_insee_commune" DESC NULLS LAST, "coordonneesXY" DESC NULLS LAST, "nbre_pdc" DESC NULLS LAST, "id_pdc_itinerance" DESC NULLS LAST, "id_pdc_local" DESC NULLS LAST, "puissance_nominale" DESC NULLS LAST, "prise_type_ef" DESC NULLS LAST, "prise_type_2" DESC NULLS LAST, "prise_type_combo_ccs" DESC NULLS LAST, "prise_type_chademo" DESC NULLS LAST, "prise_type_autre" DESC NULLS LAST, "gratuit" DESC NULLS LAST, "paiement_acte" DESC NULLS LAST, "paiement_cb" DESC NULLS LAST, "paiement_autre" DESC NULLS LAST, "tarification" DESC NULLS LAST, "condition_acces" DESC NULLS LAST, "reservation" DESC NULLS LAST, "horaires" DESC NULLS LAST, "accessibilite_pmr" DESC NULLS LAST, "restriction_gabarit" DESC NULLS LAST, "station_deux_roues" DESC NULLS LAST, "raccordement" DESC NULLS LAST, "num_pdl" DESC NULLS LAST, "date_mise_en_service" DESC NULLS LAST, "observations" DESC NULLS LAST, "date_maj" DESC NULLS LAST, "cable_t2_attache" DESC NULLS LAST, "last_modified" DESC NULLS LAST, "datagouv_dataset_id" DESC NULLS LAST, "datagouv_resource_id" DESC NULLS LAST, "datagouv_organization_or_owner" DESC NULLS LAST, "consolidated_longitude" DESC NULLS LAST, "consolidated_latitude" DESC NULLS LAST, "consolidated_code_postal" DESC NULLS LAST, "consolidated_commune" DESC NULLS LAST, "consolidated_is_lon_lat_correct" DESC NULLS LAST, "consolidated_is_code_insee_verified" DESC NULLS LAST) AS place
  FROM irve_points
  WHERE regexp_replace(id_pdc_itinerance, '^\s+|\s+$', '', 'g') <> '' AND lower(regexp_replace(id_pdc_itinerance, '^\s+|\s+$', '', 'g')) <> 'non concerné'
    AND code_insee_commune IS DISTINCT FROM '75056'),
paris AS (
  SELECT upper(regexp_replace(id_pdc_itinerance, '^\s+|\s+$', '', 'g')) AS point_id, 'paris' AS source, id_station_itinerance, nom_operateur,
    'Paris' AS consolidated_commune, date_mise_en_service,
    CASE WHEN regexp_matches(replace(regexp_replace(CAST(puissance_nominale AS VARCHAR), '^\s+|\s+$', '', 'g'), ',', '.'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN TRY_CAST(replace(regexp_replace(CAST(puissance_nominale AS VARCHAR), '^\s+|\s+$', '', 'g'), ',', '.') AS DOUBLE) END AS power,
    CASE WHEN regexp_matches(regexp_replace(string_split_regex(translate("coordonneesXY", '[]', ''), ',\s*')[1], '^\s+|\s+$', '', 'g'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN TRY_CAST(regexp_replace(string_split_regex(translate("coordonneesXY", '[]', ''), ',\s*')[1], '^\s+|\s+$', '', 'g') AS DOUBLE) END AS lon,
    CASE WHEN regexp_matches(regexp_replace(string_split_regex(translate("coordonneesXY", '[]', ''), ',\s*')[2], '^\s+|\s+$', '', 'g'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN TRY_CAST(regexp_replace(string_split_regex(translate("coordonneesXY", '[]', ''), ',\s*')[2], '^\s+|\s+$', '', 'g') AS DOUBLE) END AS lat,
    count(*) OVER (PARTITION BY point_id) AS n,
    row_number() OVER (PARTITION BY point_id ORDER BY date_maj DESC NULLS LAST, "id_pdc_itinerance" DESC NULLS LAST, "id_station_itinerance" DESC NULLS LAST, "nom_station" DESC NULLS LAST, "adresse_station" DESC NULLS LAST, "code_insee_commune" DESC NULLS LAST, "arrondissement" DESC NULLS LAST, "coordonneesXY" DESC NULLS LAST, "nbre_pdc" DESC NULLS LAST, "puissance_nominale" DESC NULLS LAST, "prise_type_2" DESC NULLS LAST, "prise_type_combo_ccs" DESC NULLS LAST, "gratuit" DESC NULLS LAST, "horaires" DESC NULLS LAST, "accessibilite_pmr" DESC NULLS LAST, "nom_operateur" DESC NULLS LAST, "date_mise_en_service" DESC NULLS LAST, "date_maj" DESC NULLS LAST, "statut_pdc" DESC NULLS LAST) AS place
  FROM paris_points
  WHERE regexp_replace(id_pdc_itinerance, '^\s+|\s+$', '', 'g') <> '' AND lower(regexp_replace(id_pdc_itinerance, '^\s+|\s+$', '', 'g')) <> 'non concerné')
SELECT point_id, source, id_station_itinerance, nom_operateur, consolidated_commune, date_mise_en_service,
  CASE WHEN power >= 1000 AND isfinite(power) THEN power / 1000 WHEN power > 0 AND isfinite(power) THEN power END AS power_kw,
  lon, lat,
  coalesce((SELECT n FROM national AS x WHERE x.point_id = r.point_id AND place = 1), 0) AS n_national,
  coalesce((SELECT n FROM paris AS x WHERE x.point_id = r.point_id AND place = 1), 0) AS n_paris
FROM (SELECT * FROM paris WHERE place = 1
  UNION ALL SELECT * FROM national WHERE place = 1 AND point_id NOT IN (SELECT point_id FROM paris)) AS r
