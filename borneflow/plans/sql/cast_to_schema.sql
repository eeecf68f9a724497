SELECT "nom_amenageur" AS "nom_amenageur", "siren_amenageur" AS "siren_amenageur", "contact_amenageur" AS "contact_amenageur", "nom_operateur" AS "nom_operateur", "contact_operateur" AS "contact_operateur", "telephone_operateur" AS "telephone_operateur", "nom_enseigne" AS "nom_enseigne", "id_station_itinerance" AS "id_station_itinerance", "id_station_local" AS "id_station_local", "nom_station" AS "nom_station", "implantation_station" AS "implantation_station", "adresse_station" AS "adresse_station", (CASE WHEN regexp_matches(regexp_replace("code_insee_commune", '^\s+|\s+$', '', 'g'), '^[+-]?\d+(\.\d*)?$') THEN TRY_CAST(regexp_extract(regexp_replace("code_insee_commune", '^\s+|\s+$', '', 'g'), '^([+-]?\d+)', 1) AS INTEGER) END) AS "code_insee_commune", "coordonneesXY" AS "coordonneesXY", (CASE WHEN regexp_matches(regexp_replace("nbre_pdc", '^\s+|\s+$', '', 'g'), '^[+-]?\d+(\.\d*)?$') THEN TRY_CAST(regexp_extract(regexp_replace("nbre_pdc", '^\s+|\s+$', '', 'g'), '^([+-]?\d+)', 1) AS INTEGER) END) AS "nbre_pdc", "id_pdc_itinerance" AS "id_pdc_itinerance", "id_pdc_local" AS "id_pdc_local", (CASE WHEN regexp_matches(regexp_replace("puissance_nominale", '^\s+|\s+$', '', 'g'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN TRY_CAST(regexp_replace("puissance_nominale", '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS "puissance_nominale", "prise_type_ef" AS "prise_type_ef", (CASE WHEN lower(regexp_replace("prise_type_2", '^\s+|\s+$', '', 'g')) IN ('true', 't', 'yes', 'y', '1') THEN true WHEN lower(regexp_replace("prise_type_2", '^\s+|\s+$', '', 'g')) IN ('false', 'f', 'no', 'n', '0') THEN false END) AS "prise_type_2", (CASE WHEN lower(regexp_replace("prise_type_combo_ccs", '^\s+|\s+$', '', 'g')) IN ('true', 't', 'yes', 'y', '1') THEN true WHEN lower(regexp_replace("prise_type_combo_ccs", '^\s+|\s+$', '', 'g')) IN ('false', 'f', 'no', 'n', '0') THEN false END) AS "prise_type_combo_ccs", "prise_type_chademo" AS "prise_type_chademo", "prise_type_autre" AS "prise_type_autre", (CASE WHEN lower(regexp_replace("gratuit", '^\s+|\s+$', '', 'g')) IN ('true', 't', 'yes', 'y', '1') THEN true WHEN lower(regexp_replace("gratuit", '^\s+|\s+$', '', 'g')) IN ('false', 'f', 'no', 'n', '0') THEN false END) AS "gratuit", "paiement_acte" AS "paiement_acte", "paiement_cb" AS "paiement_cb", "paiement_autre" AS "paiement_autre", "tarification" AS "tarification", "condition_acces" AS "condition_acces", "reservation" AS "reservation", "horaires" AS "horaires", "accessibilite_pmr" AS "accessibilite_pmr", "restriction_gabarit" AS "restriction_gabarit", "station_deux_roues" AS "station_deux_roues", "raccordement" AS "raccordement", "num_pdl" AS "num_pdl", "date_mise_en_service" AS "date_mise_en_service", "observations" AS "observations", "date_maj" AS "date_maj", "cable_t2_attache" AS "cable_t2_attache", "last_modified" AS "last_modified", "datagouv_dataset_id" AS "datagouv_dataset_id", "datagouv_resource_id" AS "datagouv_resource_id", "datagouv_organization_or_owner" AS "datagouv_organization_or_owner", "consolidated_longitude" AS "consolidated_longitude", "consolidated_latitude" AS "consolidated_latitude", "consolidated_code_postal" AS "consolidated_code_postal", "consolidated_commune" AS "consolidated_commune", "consolidated_is_lon_lat_correct" AS "consolidated_is_lon_lat_correct", "consolidated_is_code_insee_verified" AS "consolidated_is_code_insee_verified" FROM irve_points
