WITH b AS (SELECT *, CAST(year(partition_date) AS INTEGER) AS "year", CAST(month(partition_date) AS INTEGER) AS "month", CAST(day(partition_date) AS INTEGER) AS "day" FROM (SELECT *, (CASE WHEN date_mise_en_service IS NULL THEN DATE '2025-06-18' ELSE (CASE WHEN regexp_matches(date_mise_en_service, '^\s*(\d{1,4})-(\d{1,2})-(\d{1,2})') THEN TRY_CAST(lpad(regexp_extract(date_mise_en_service, '^\s*(\d{1,4})-(\d{1,2})-(\d{1,2})', 1), 4, '0') || '-' || lpad(regexp_extract(date_mise_en_service, '^\s*(\d{1,4})-(\d{1,2})-(\d{1,2})', 2), 2, '0') || '-' || lpad(regexp_extract(date_mise_en_service, '^\s*(\d{1,4})-(\d{1,2})-(\d{1,2})', 3), 2, '0') AS DATE) END) END) AS partition_date FROM (SELECT "nom_amenageur", "siren_amenageur", "contact_amenageur", "nom_operateur", "contact_operateur", "telephone_operateur", "nom_enseigne", "id_station_itinerance", "id_station_local", "nom_station", "implantation_station", "adresse_station", "code_insee_commune", "coordonneesXY", "nbre_pdc", "id_pdc_itinerance", "id_pdc_local", "puissance_nominale", "prise_type_ef", "prise_type_2", "prise_type_combo_ccs", "prise_type_chademo", "prise_type_autre", "gratuit", "paiement_acte", "paiement_cb", "paiement_autre", "tarification", "condition_acces", "reservation", "horaires", "accessibilite_pmr", "restriction_gabarit", "station_deux_roues", "raccordement", "num_pdl", (CASE WHEN "date_mise_en_service" = '' OR regexp_matches("date_mise_en_service", '^000[0-9]') THEN NULL ELSE "date_mise_en_service" END) AS "date_mise_en_service", "observations", (CASE WHEN "date_maj" = '' OR regexp_matches("date_maj", '^000[0-9]') THEN NULL ELSE "date_maj" END) AS "date_maj", "cable_t2_attache", "last_modified", "datagouv_dataset_id", "datagouv_resource_id", "datagouv_organization_or_owner", (CASE WHEN "consolidated_longitude" = '' OR regexp_matches("consolidated_longitude", '^000[0-9]') THEN NULL ELSE "consolidated_longitude" END) AS "consolidated_longitude", (CASE WHEN "consolidated_latitude" = '' OR regexp_matches("consolidated_latitude", '^000[0-9]') THEN NULL ELSE "consolidated_latitude" END) AS "consolidated_latitude", (CASE WHEN "consolidated_code_postal" = '' OR regexp_matches("consolidated_code_postal", '^000[0-9]') THEN NULL ELSE "consolidated_code_postal" END) AS "consolidated_code_postal", (CASE WHEN "consolidated_commune" = '' OR regexp_matches("consolidated_commune", '^000[0-9]') THEN NULL ELSE "consolidated_commune" END) AS "consolidated_commune", (CASE WHEN "consolidated_is_lon_lat_correct" = '' OR regexp_matches("consolidated_is_lon_lat_correct", '^000[0-9]') THEN NULL ELSE "consolidated_is_lon_lat_correct" END) AS "consolidated_is_lon_lat_correct", (CASE WHEN "consolidated_is_code_insee_verified" = '' OR regexp_matches("consolidated_is_code_insee_verified", '^000[0-9]') THEN NULL ELSE "consolidated_is_code_insee_verified" END) AS "consolidated_is_code_insee_verified" FROM irve_points))), batch AS (SELECT *, CAST(year(partition_date) AS INTEGER) AS "year", CAST(month(partition_date) AS INTEGER) AS "month", CAST(day(partition_date) AS INTEGER) AS "day" FROM (SELECT *, (CASE WHEN date_mise_en_service IS NULL THEN DATE '2025-06-18' ELSE (CASE WHEN regexp_matches(date_mise_en_service, '^\s*(\d{1,4})-(\d{1,2})-(\d{1,2})') THEN TRY_CAST(lpad(regexp_extract(date_mise_en_service, '^\s*(\d{1,4})-(\d{1,2})-(\d{1,2})', 1), 4, '0') || '-' || lpad(regexp_extract(date_mise_en_service, '^\s*(\d{1,4})-(\d{1,2})-(\d{1,2})', 2), 2, '0') || '-' || lpad(regexp_extract(date_mise_en_service, '^\s*(\d{1,4})-(\d{1,2})-(\d{1,2})', 3), 2, '0') AS DATE) END) END) AS partition_date FROM (SELECT CAST(NULL AS VARCHAR) AS "nom_amenageur", CAST(NULL AS VARCHAR) AS "siren_amenageur", CAST(NULL AS VARCHAR) AS "contact_amenageur", CAST("nom_operateur" AS VARCHAR) AS "nom_operateur", CAST(NULL AS VARCHAR) AS "contact_operateur", CAST(NULL AS VARCHAR) AS "telephone_operateur", CAST(NULL AS VARCHAR) AS "nom_enseigne", CAST("id_station_itinerance" AS VARCHAR) AS "id_station_itinerance", CAST(NULL AS VARCHAR) AS "id_station_local", CAST(NULL AS VARCHAR) AS "nom_station", CAST(NULL AS VARCHAR) AS "implantation_station", CAST(NULL AS VARCHAR) AS "adresse_station", CAST("code_insee_commune" AS VARCHAR) AS "code_insee_commune", CAST("coordonneesXY" AS VARCHAR) AS "coordonneesXY", CAST(NULL AS VARCHAR) AS "nbre_pdc", CAST("id_pdc_itinerance" AS VARCHAR) AS "id_pdc_itinerance", CAST(NULL AS VARCHAR) AS "id_pdc_local", CAST("puissance_nominale" AS VARCHAR) AS "puissance_nominale", CAST(NULL AS VARCHAR) AS "prise_type_ef", CAST(NULL AS VARCHAR) AS "prise_type_2", CAST(NULL AS VARCHAR) AS "prise_type_combo_ccs", CAST(NULL AS VARCHAR) AS "prise_type_chademo", CAST(NULL AS VARCHAR) AS "prise_type_autre", CAST(NULL AS VARCHAR) AS "gratuit", CAST(NULL AS VARCHAR) AS "paiement_acte", CAST(NULL AS VARCHAR) AS "paiement_cb", CAST(NULL AS VARCHAR) AS "paiement_autre", CAST(NULL AS VARCHAR) AS "tarification", CAST(NULL AS VARCHAR) AS "condition_acces", CAST(NULL AS VARCHAR) AS "reservation", CAST(NULL AS VARCHAR) AS "horaires", CAST(NULL AS VARCHAR) AS "accessibilite_pmr", CAST(NULL AS VARCHAR) AS "restriction_gabarit", CAST(NULL AS VARCHAR) AS "station_deux_roues", CAST(NULL AS VARCHAR) AS "raccordement", CAST(NULL AS VARCHAR) AS "num_pdl", CAST("date_mise_en_service" AS VARCHAR) AS "date_mise_en_service", CAST(NULL AS VARCHAR) AS "observations", CAST("date_maj" AS VARCHAR) AS "date_maj", CAST(NULL AS VARCHAR) AS "cable_t2_attache", strftime(last_modified AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%f') || '+00:00' AS last_modified, CAST(NULL AS VARCHAR) AS "datagouv_dataset_id", CAST(NULL AS VARCHAR) AS "datagouv_resource_id", CAST(NULL AS VARCHAR) AS "datagouv_organization_or_owner", CAST(NULL AS VARCHAR) AS "consolidated_longitude", CAST(NULL AS VARCHAR) AS "consolidated_latitude", CAST(NULL AS VARCHAR) AS "consolidated_code_postal", CAST("consolidated_commune" AS VARCHAR) AS "consolidated_commune", CAST(NULL AS VARCHAR) AS "consolidated_is_lon_lat_correct", CAST(NULL AS VARCHAR) AS "consolidated_is_code_insee_verified" FROM (SELECT DISTINCT * FROM irve_updates) WHERE lower(regexp_replace(action, '^\s+|\s+$', '', 'g')) = 'upsert')))
SELECT * FROM b WHERE NOT EXISTS (
  SELECT 1 FROM batch WHERE batch."year" IS NOT DISTINCT FROM b."year" AND batch."month" IS NOT DISTINCT FROM b."month" AND batch."day" IS NOT DISTINCT FROM b."day")
UNION ALL SELECT * FROM batch
