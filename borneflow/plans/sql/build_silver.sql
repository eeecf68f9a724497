SELECT *, (CASE WHEN regexp_matches(regexp_replace(string_split_regex(replace(replace(coordonneesXY, '[', ''), ']', ''), ',\s*')[1], '^\s+|\s+$', '', 'g'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN TRY_CAST(regexp_replace(string_split_regex(replace(replace(coordonneesXY, '[', ''), ']', ''), ',\s*')[1], '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS lon, (CASE WHEN regexp_matches(regexp_replace(string_split_regex(replace(replace(coordonneesXY, '[', ''), ']', ''), ',\s*')[2], '^\s+|\s+$', '', 'g'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN TRY_CAST(regexp_replace(string_split_regex(replace(replace(coordonneesXY, '[', ''), ']', ''), ',\s*')[2], '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS lat FROM (SELECT "nom_operateur" AS "nom_operateur", "id_station_itinerance" AS "id_station_itinerance", "nom_station" AS "nom_station", "adresse_station" AS "adresse_station", (CASE WHEN regexp_matches(regexp_replace("code_insee_commune", '^\s+|\s+$', '', 'g'), '^[+-]?\d+(\.\d*)?$') THEN TRY_CAST(regexp_extract(regexp_replace("code_insee_commune", '^\s+|\s+$', '', 'g'), '^([+-]?\d+)', 1) AS INTEGER) END) AS "code_insee_commune", "coordonneesXY" AS "coordonneesXY", (CASE WHEN regexp_matches(regexp_replace("nbre_pdc", '^\s+|\s+$', '', 'g'), '^[+-]?\d+(\.\d*)?$') THEN TRY_CAST(regexp_extract(regexp_replace("nbre_pdc", '^\s+|\s+$', '', 'g'), '^([+-]?\d+)', 1) AS INTEGER) END) AS "nbre_pdc", "id_pdc_itinerance" AS "id_pdc_itinerance", (CASE WHEN regexp_matches(regexp_replace("puissance_nominale", '^\s+|\s+$', '', 'g'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN TRY_CAST(regexp_replace("puissance_nominale", '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS "puissance_nominale", (CASE WHEN lower(regexp_replace("prise_type_2", '^\s+|\s+$', '', 'g')) IN ('true', 't', 'yes', 'y', '1') THEN true WHEN lower(regexp_replace("prise_type_2", '^\s+|\s+$', '', 'g')) IN ('false', 'f', 'no', 'n', '0') THEN false END) AS "prise_type_2", (CASE WHEN lower(regexp_replace("prise_type_combo_ccs", '^\s+|\s+$', '', 'g')) IN ('true', 't', 'yes', 'y', '1') THEN true WHEN lower(regexp_replace("prise_type_combo_ccs", '^\s+|\s+$', '', 'g')) IN ('false', 'f', 'no', 'n', '0') THEN false END) AS "prise_type_combo_ccs", (CASE WHEN lower(regexp_replace("gratuit", '^\s+|\s+$', '', 'g')) IN ('true', 't', 'yes', 'y', '1') THEN true WHEN lower(regexp_replace("gratuit", '^\s+|\s+$', '', 'g')) IN ('false', 'f', 'no', 'n', '0') THEN false END) AS "gratuit", "horaires" AS "horaires", "accessibilite_pmr" AS "accessibilite_pmr", "date_mise_en_service" AS "date_mise_en_service", "date_maj" AS "date_maj", "consolidated_commune" AS "consolidated_commune", "partition_date" AS "partition_date", "year" AS "year", "month" AS "month", "day" AS "day" FROM (SELECT *, CAST(year(partition_date) AS INTEGER) AS "year", CAST(month(partition_date) AS INTEGER) AS "month", CAST(day(partition_date) AS INTEGER) AS "day" FROM (SELECT *, (CASE WHEN date_mise_en_service IS NULL THEN DATE '2025-06-18' ELSE (CASE WHEN regexp_matches(date_mise_en_service, '^\s*(\d{1,4})-(\d{1,2})-(\d{1,2})') THEN TRY_CAST(lpad(regexp_extract(date_mise_en_service, '^\s*(\d{1,4})-(\d{1,2})-(\d{1,2})', 1), 4, '0') || '-' || lpad(regexp_extract(date_mise_en_service, '^\s*(\d{1,4})-(\d{1,2})-(\d{1,2})', 2), 2, '0') || '-' || lpad(regexp_extract(date_mise_en_service, '^\s*(\d{1,4})-(\d{1,2})-(\d{1,2})', 3), 2, '0') AS DATE) END) END) AS partition_date FROM (SELECT "nom_amenageur", "siren_amenageur", "contact_amenageur", "nom_operateur", "contact_operateur", "telephone_operateur", "nom_enseigne", "id_station_itinerance", "id_station_local", "nom_station", "implantation_station", "adresse_station", "code_insee_commune", "coordonneesXY", "nbre_pdc", "id_pdc_itinerance", "id_pdc_local", "puissance_nominale", "prise_type_ef", "prise_type_2", "prise_type_combo_ccs", "prise_type_chademo", "prise_type_autre", "gratuit", "paiement_acte", "paiement_cb", "paiement_autre", "tarification", "condition_acces", "reservation", "horaires", "accessibilite_pmr", "restriction_gabarit", "station_deux_roues", "raccordement", "num_pdl", (CASE WHEN "date_mise_en_service" = '' OR regexp_matches("date_mise_en_service", '^000[0-9]') THEN NULL ELSE "date_mise_en_service" END) AS "date_mise_en_service", "observations", (CASE WHEN "date_maj" = '' OR regexp_matches("date_maj", '^000[0-9]') THEN NULL ELSE "date_maj" END) AS "date_maj", "cable_t2_attache", "last_modified", "datagouv_dataset_id", "datagouv_resource_id", "datagouv_organization_or_owner", (CASE WHEN "consolidated_longitude" = '' OR regexp_matches("consolidated_longitude", '^000[0-9]') THEN NULL ELSE "consolidated_longitude" END) AS "consolidated_longitude", (CASE WHEN "consolidated_latitude" = '' OR regexp_matches("consolidated_latitude", '^000[0-9]') THEN NULL ELSE "consolidated_latitude" END) AS "consolidated_latitude", (CASE WHEN "consolidated_code_postal" = '' OR regexp_matches("consolidated_code_postal", '^000[0-9]') THEN NULL ELSE "consolidated_code_postal" END) AS "consolidated_code_postal", (CASE WHEN "consolidated_commune" = '' OR regexp_matches("consolidated_commune", '^000[0-9]') THEN NULL ELSE "consolidated_commune" END) AS "consolidated_commune", (CASE WHEN "consolidated_is_lon_lat_correct" = '' OR regexp_matches("consolidated_is_lon_lat_correct", '^000[0-9]') THEN NULL ELSE "consolidated_is_lon_lat_correct" END) AS "consolidated_is_lon_lat_correct", (CASE WHEN "consolidated_is_code_insee_verified" = '' OR regexp_matches("consolidated_is_code_insee_verified", '^000[0-9]') THEN NULL ELSE "consolidated_is_code_insee_verified" END) AS "consolidated_is_code_insee_verified" FROM irve_points))) WHERE code_insee_commune IS DISTINCT FROM '75056'
UNION ALL
SELECT "nom_operateur" AS "nom_operateur", "id_station_itinerance" AS "id_station_itinerance", "nom_station" AS "nom_station", "adresse_station" AS "adresse_station", "code_insee_commune" AS "code_insee_commune", "coordonneesXY" AS "coordonneesXY", "nbre_pdc" AS "nbre_pdc", "id_pdc_itinerance" AS "id_pdc_itinerance", "puissance_nominale" AS "puissance_nominale", "prise_type_2" AS "prise_type_2", "prise_type_combo_ccs" AS "prise_type_combo_ccs", "gratuit" AS "gratuit", "horaires" AS "horaires", "accessibilite_pmr" AS "accessibilite_pmr", "date_mise_en_service" AS "date_mise_en_service", "date_maj" AS "date_maj", 'Paris' AS "consolidated_commune", "partition_date" AS "partition_date", "year" AS "year", "month" AS "month", "day" AS "day" FROM (SELECT *, CAST(year(partition_date) AS INTEGER) AS "year", CAST(month(partition_date) AS INTEGER) AS "month", CAST(day(partition_date) AS INTEGER) AS "day" FROM (SELECT *, (CASE WHEN date_mise_en_service IS NULL THEN DATE '2025-06-18' ELSE (CASE WHEN regexp_matches(date_mise_en_service, '^\s*(\d{1,4})-(\d{1,2})-(\d{1,2})') THEN TRY_CAST(lpad(regexp_extract(date_mise_en_service, '^\s*(\d{1,4})-(\d{1,2})-(\d{1,2})', 1), 4, '0') || '-' || lpad(regexp_extract(date_mise_en_service, '^\s*(\d{1,4})-(\d{1,2})-(\d{1,2})', 2), 2, '0') || '-' || lpad(regexp_extract(date_mise_en_service, '^\s*(\d{1,4})-(\d{1,2})-(\d{1,2})', 3), 2, '0') AS DATE) END) END) AS partition_date FROM paris_points)))
