WITH old AS (
SELECT * EXCLUDE (_rn) FROM (
  SELECT *, count(*) OVER (PARTITION BY id_pdc_itinerance) AS n_versions,
    row_number() OVER (PARTITION BY id_pdc_itinerance ORDER BY TRY_CAST(last_modified AS TIMESTAMPTZ) DESC NULLS LAST, "nom_amenageur" DESC NULLS LAST, "siren_amenageur" DESC NULLS LAST, "contact_amenageur" DESC NULLS LAST, "nom_operateur" DESC NULLS LAST, "contact_operateur" DESC NULLS LAST, "telephone_operateur" DESC NULLS LAST, "nom_enseigne" DESC NULLS LAST, "id_station_itinerance" DESC NULLS LAST, "id_station_local" DESC NULLS LAST, "nom_station" DESC NULLS LAST, "implantation_station" DESC NULLS LAST, "adresse_station" DESC NULLS LAST, "code_insee_commune" DESC NULLS LAST, "coordonneesXY" DESC NULLS LAST, "nbre_pdc" DESC NULLS LAST, "id_pdc_itinerance" DESC NULLS LAST, "id_pdc_local" DESC NULLS LAST, "puissance_nominale" DESC NULLS LAST, "prise_type_ef" DESC NULLS LAST, "prise_type_2" DESC NULLS LAST, "prise_type_combo_ccs" DESC NULLS LAST, "prise_type_chademo" DESC NULLS LAST, "prise_type_autre" DESC NULLS LAST, "gratuit" DESC NULLS LAST, "paiement_acte" DESC NULLS LAST, "paiement_cb" DESC NULLS LAST, "paiement_autre" DESC NULLS LAST, "tarification" DESC NULLS LAST, "condition_acces" DESC NULLS LAST, "reservation" DESC NULLS LAST, "horaires" DESC NULLS LAST, "accessibilite_pmr" DESC NULLS LAST, "restriction_gabarit" DESC NULLS LAST, "station_deux_roues" DESC NULLS LAST, "raccordement" DESC NULLS LAST, "num_pdl" DESC NULLS LAST, "date_mise_en_service" DESC NULLS LAST, "observations" DESC NULLS LAST, "date_maj" DESC NULLS LAST, "cable_t2_attache" DESC NULLS LAST, "last_modified" DESC NULLS LAST, "datagouv_dataset_id" DESC NULLS LAST, "datagouv_resource_id" DESC NULLS LAST, "datagouv_organization_or_owner" DESC NULLS LAST, "consolidated_longitude" DESC NULLS LAST, "consolidated_latitude" DESC NULLS LAST, "consolidated_code_postal" DESC NULLS LAST, "consolidated_commune" DESC NULLS LAST, "consolidated_is_lon_lat_correct" DESC NULLS LAST, "consolidated_is_code_insee_verified" DESC NULLS LAST) AS _rn
  FROM irve_points WHERE (id_pdc_itinerance IS NOT NULL AND lower(id_pdc_itinerance) <> 'non concerné')
) WHERE _rn = 1
), cur AS (
WITH base AS (
  SELECT id_pdc_itinerance, nom_operateur, code_insee_commune, consolidated_commune, coordonneesXY, puissance_nominale, date_mise_en_service, TRY_CAST(last_modified AS TIMESTAMPTZ) AS ts, CAST(NULL AS BIGINT) AS change_id, 0 AS src, false AS is_deleted
  FROM (SELECT * EXCLUDE (_rn) FROM (
  SELECT *, count(*) OVER (PARTITION BY id_pdc_itinerance) AS n_versions,
    row_number() OVER (PARTITION BY id_pdc_itinerance ORDER BY TRY_CAST(last_modified AS TIMESTAMPTZ) DESC NULLS LAST, "nom_amenageur" DESC NULLS LAST, "siren_amenageur" DESC NULLS LAST, "contact_amenageur" DESC NULLS LAST, "nom_operateur" DESC NULLS LAST, "contact_operateur" DESC NULLS LAST, "telephone_operateur" DESC NULLS LAST, "nom_enseigne" DESC NULLS LAST, "id_station_itinerance" DESC NULLS LAST, "id_station_local" DESC NULLS LAST, "nom_station" DESC NULLS LAST, "implantation_station" DESC NULLS LAST, "adresse_station" DESC NULLS LAST, "code_insee_commune" DESC NULLS LAST, "coordonneesXY" DESC NULLS LAST, "nbre_pdc" DESC NULLS LAST, "id_pdc_itinerance" DESC NULLS LAST, "id_pdc_local" DESC NULLS LAST, "puissance_nominale" DESC NULLS LAST, "prise_type_ef" DESC NULLS LAST, "prise_type_2" DESC NULLS LAST, "prise_type_combo_ccs" DESC NULLS LAST, "prise_type_chademo" DESC NULLS LAST, "prise_type_autre" DESC NULLS LAST, "gratuit" DESC NULLS LAST, "paiement_acte" DESC NULLS LAST, "paiement_cb" DESC NULLS LAST, "paiement_autre" DESC NULLS LAST, "tarification" DESC NULLS LAST, "condition_acces" DESC NULLS LAST, "reservation" DESC NULLS LAST, "horaires" DESC NULLS LAST, "accessibilite_pmr" DESC NULLS LAST, "restriction_gabarit" DESC NULLS LAST, "station_deux_roues" DESC NULLS LAST, "raccordement" DESC NULLS LAST, "num_pdl" DESC NULLS LAST, "date_mise_en_service" DESC NULLS LAST, "observations" DESC NULLS LAST, "date_maj" DESC NULLS LAST, "cable_t2_attache" DESC NULLS LAST, "last_modified" DESC NULLS LAST, "datagouv_dataset_id" DESC NULLS LAST, "datagouv_resource_id" DESC NULLS LAST, "datagouv_organization_or_owner" DESC NULLS LAST, "consolidated_longitude" DESC NULLS LAST, "consolidated_latitude" DESC NULLS LAST, "consolidated_code_postal" DESC NULLS LAST, "consolidated_commune" DESC NULLS LAST, "consolidated_is_lon_lat_correct" DESC NULLS LAST, "consolidated_is_code_insee_verified" DESC NULLS LAST) AS _rn
  FROM irve_points WHERE (id_pdc_itinerance IS NOT NULL AND lower(id_pdc_itinerance) <> 'non concerné')
) WHERE _rn = 1)
), chg AS (
  SELECT id_pdc_itinerance, nom_operateur, code_insee_commune, consolidated_commune, coordonneesXY, puissance_nominale, date_mise_en_service, last_modified AS ts, change_id, 1 AS src, lower(regexp_replace(action, '^\s+|\s+$', '', 'g')) = 'delete' AS is_deleted
  FROM (SELECT DISTINCT * FROM irve_updates) WHERE (id_pdc_itinerance IS NOT NULL AND lower(id_pdc_itinerance) <> 'non concerné') AND lower(regexp_replace(action, '^\s+|\s+$', '', 'g')) IN ('upsert', 'delete')
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id_pdc_itinerance ORDER BY src DESC, ts DESC NULLS LAST, change_id DESC NULLS LAST) AS rn
  FROM (SELECT * FROM base UNION ALL SELECT * FROM chg)
)
SELECT id_pdc_itinerance, nom_operateur, code_insee_commune, consolidated_commune, coordonneesXY, puissance_nominale, date_mise_en_service, ts AS last_modified, CASE WHEN src = 1 THEN 'change' ELSE 'base' END AS source
FROM ranked WHERE rn = 1 AND NOT is_deleted
)
SELECT id_pdc_itinerance, 'nom_operateur' AS column_name, 'modified' AS change, b.nom_operateur AS old_value, a.nom_operateur AS new_value FROM old b JOIN cur a USING (id_pdc_itinerance) WHERE b.nom_operateur IS DISTINCT FROM a.nom_operateur
UNION ALL
SELECT id_pdc_itinerance, 'code_insee_commune' AS column_name, 'modified' AS change, b.code_insee_commune AS old_value, a.code_insee_commune AS new_value FROM old b JOIN cur a USING (id_pdc_itinerance) WHERE b.code_insee_commune IS DISTINCT FROM a.code_insee_commune
UNION ALL
SELECT id_pdc_itinerance, 'consolidated_commune' AS column_name, 'modified' AS change, b.consolidated_commune AS old_value, a.consolidated_commune AS new_value FROM old b JOIN cur a USING (id_pdc_itinerance) WHERE b.consolidated_commune IS DISTINCT FROM a.consolidated_commune
UNION ALL
SELECT id_pdc_itinerance, 'coordonneesXY' AS column_name, 'modified' AS change, b.coordonneesXY AS old_value, a.coordonneesXY AS new_value FROM old b JOIN cur a USING (id_pdc_itinerance) WHERE b.coordonneesXY IS DISTINCT FROM a.coordonneesXY
UNION ALL
SELECT id_pdc_itinerance, 'puissance_nominale' AS column_name, 'modified' AS change, b.puissance_nominale AS old_value, a.puissance_nominale AS new_value FROM old b JOIN cur a USING (id_pdc_itinerance) WHERE b.puissance_nominale IS DISTINCT FROM a.puissance_nominale
UNION ALL
SELECT id_pdc_itinerance, 'date_mise_en_service' AS column_name, 'modified' AS change, b.date_mise_en_service AS old_value, a.date_mise_en_service AS new_value FROM old b JOIN cur a USING (id_pdc_itinerance) WHERE b.date_mise_en_service IS DISTINCT FROM a.date_mise_en_service
UNION ALL
SELECT id_pdc_itinerance, 'id_pdc_itinerance', 'added', NULL, id_pdc_itinerance FROM cur ANTI JOIN old USING (id_pdc_itinerance)
UNION ALL
SELECT id_pdc_itinerance, 'id_pdc_itinerance', 'removed', id_pdc_itinerance, NULL FROM old ANTI JOIN cur USING (id_pdc_itinerance)
