WITH v AS (
  SELECT id_pdc_itinerance, CAST(NULL AS BIGINT) AS change_id, TRY_CAST(last_modified AS TIMESTAMPTZ) AS valid_from, false AS is_deleted, code_insee_commune, 0 AS o FROM (SELECT * EXCLUDE (_rn) FROM (
  SELECT *, count(*) OVER (PARTITION BY id_pdc_itinerance) AS n_versions,
    row_number() OVER (PARTITION BY id_pdc_itinerance ORDER BY TRY_CAST(last_modified AS TIMESTAMPTZ) DESC NULLS LAST, "nom_amenageur" DESC NULLS LAST, "siren_amenageur" DESC NULLS LAST, "contact_amenageur" DESC NULLS LAST, "nom_operateur" DESC NULLS LAST, "contact_operateur" DESC NULLS LAST, "telephone_operateur" DESC NULLS LAST, "nom_enseigne" DESC NULLS LAST, "id_station_itinerance" DESC NULLS LAST, "id_station_local" DESC NULLS LAST, "nom_station" DESC NULLS LAST, "implantation_station" DESC NULLS LAST, "adresse_station" DESC NULLS LAST, "code_insee_commune" DESC NULLS LAST, "coordonneesXY" DESC NULLS LAST, "nbre_pdc" DESC NULLS LAST, "id_pdc_itinerance" DESC NULLS LAST, "id_pdc_local" DESC NULLS LAST, "puissance_nominale" DESC NULLS LAST, "prise_type_ef" DESC NULLS LAST, "prise_type_2" DESC NULLS LAST, "prise_type_combo_ccs" DESC NULLS LAST, "prise_type_chademo" DESC NULLS LAST, "prise_type_autre" DESC NULLS LAST, "gratuit" DESC NULLS LAST, "paiement_acte" DESC NULLS LAST, "paiement_cb" DESC NULLS LAST, "paiement_autre" DESC NULLS LAST, "tarification" DESC NULLS LAST, "condition_acces" DESC NULLS LAST, "reservation" DESC NULLS LAST, "horaires" DESC NULLS LAST, "accessibilite_pmr" DESC NULLS LAST, "restriction_gabarit" DESC NULLS LAST, "station_deux_roues" DESC NULLS LAST, "raccordement" DESC NULLS LAST, "num_pdl" DESC NULLS LAST, "date_mise_en_service" DESC NULLS LAST, "observations" DESC NULLS LAST, "date_maj" DESC NULLS LAST, "cable_t2_attache" DESC NULLS LAST, "last_modified" DESC NULLS LAST, "datagouv_dataset_id" DESC NULLS LAST, "datagouv_resource_id" DESC NULLS LAST, "datagouv_organization_or_owner" DESC NULLS LAST, "consolidated_longitude" DESC NULLS LAST, "consolidated_latitude" DESC NULLS LAST, "consolidated_code_postal" DESC NULLS LAST, "consolidated_commune" DESC NULLS LAST, "consolidated_is_lon_lat_correct" DESC NULLS LAST, "consolidated_is_code_insee_verified" DESC NULLS LAST) AS _rn
  FROM irve_points WHERE (id_pdc_itinerance IS NOT NULL AND lower(id_pdc_itinerance) <> 'non concerné')
) WHERE _rn = 1)
  UNION ALL
  SELECT id_pdc_itinerance, change_id, last_modified, coalesce(lower(regexp_replace(action, '^\s+|\s+$', '', 'g')) = 'delete', false), code_insee_commune, 1 FROM (SELECT DISTINCT * FROM irve_updates) WHERE (id_pdc_itinerance IS NOT NULL AND lower(id_pdc_itinerance) <> 'non concerné')),
h AS (
  SELECT *, row_number() OVER (PARTITION BY id_pdc_itinerance ORDER BY valid_from ASC NULLS FIRST, o, change_id) AS version FROM v),
days AS (
  SELECT CAST(unnest(generate_series(min(CAST(received_at AT TIME ZONE 'UTC' AS DATE)), max(CAST(received_at AT TIME ZONE 'UTC' AS DATE)), INTERVAL 1 DAY)) AS DATE) AS day
  FROM irve_updates),
last_version AS (
  SELECT day, id_pdc_itinerance, max_by(is_deleted, version) AS is_deleted, max_by(coalesce(code_insee_commune, ''), version) AS code
  FROM days JOIN h ON CAST(valid_from AT TIME ZONE 'UTC' AS DATE) <= day GROUP BY ALL),
counts AS (
  SELECT day, code_departement, count(*) AS n
  FROM last_version JOIN communes ON code_insee = regexp_replace(code, '^\s+|\s+$', '', 'g')
  WHERE NOT is_deleted GROUP BY ALL)
SELECT day, code_departement, coalesce(n, 0) AS n_active,
  coalesce(n, 0) - lag(coalesce(n, 0)) OVER (PARTITION BY code_departement ORDER BY day) AS n_change
FROM days CROSS JOIN (SELECT DISTINCT code_departement FROM communes) LEFT JOIN counts USING (day, code_departement)
