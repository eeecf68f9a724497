SELECT "nom_amenageur" AS "nom_amenageur", "siren_amenageur" AS "siren_amenageur", "contact_amenageur" AS "contact_amenageur", "nom_operateur" AS "nom_operateur", "contact_operateur" AS "contact_operateur", "telephone_operateur" AS "telephone_operateur", "nom_enseigne" AS "nom_enseigne", "id_station_itinerance" AS "id_station_itinerance", "id_station_local" AS "id_station_local", "nom_station" AS "nom_station", "implantation_station" AS "implantation_station", "adresse_station" AS "adresse_station", "code_insee_commune" AS "code_insee_commune", "coordonneesXY" AS "coordonneesXY", (CASE WHEN regexp_matches(NULLIF(regexp_replace("nbre_pdc", '^\s+|\s+$', '', 'g'), ''), '^\d+$') THEN TRY_CAST(NULLIF(regexp_replace("nbre_pdc", '^\s+|\s+$', '', 'g'), '') AS INTEGER) END) AS "nbre_pdc", "id_pdc_itinerance" AS "id_pdc_itinerance", "id_pdc_local" AS "id_pdc_local", (CASE WHEN regexp_matches(replace(regexp_replace(NULLIF(regexp_replace("puissance_nominale", '^\s+|\s+$', '', 'g'), ''), '^\s+|\s+$', '', 'g'), ',', '.'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN TRY_CAST(replace(regexp_replace(NULLIF(regexp_replace("puissance_nominale", '^\s+|\s+$', '', 'g'), ''), '^\s+|\s+$', '', 'g'), ',', '.') AS DOUBLE) END) AS "puissance_nominale", (CASE WHEN lower(regexp_replace(NULLIF(regexp_replace("prise_type_ef", '^\s+|\s+$', '', 'g'), ''), '^\s+|\s+$', '', 'g')) IN ('true', '1') THEN true WHEN lower(regexp_replace(NULLIF(regexp_replace("prise_type_ef", '^\s+|\s+$', '', 'g'), ''), '^\s+|\s+$', '', 'g')) IN ('false', '0') THEN false END) AS "prise_type_ef", (CASE WHEN lower(regexp_replace(NULLIF(regexp_replace("prise_type_2", '^\s+|\s+$', '', 'g'), ''), '^\s+|\s+$', '', 'g')) IN ('true', '1') THEN true WHEN lower(regexp_replace(NULLIF(regexp_replace("prise_type_2", '^\s+|\s+$', '', 'g'), ''), '^\s+|\s+$', '', 'g')) IN ('false', '0') THEN false END) AS "prise_type_2", (CASE WHEN lower(regexp_replace(NULLIF(regexp_replace("prise_type_combo_ccs", '^\s+|\s+$', '', 'g'), ''), '^\s+|\s+$', '', 'g')) IN ('true', '1') THEN true WHEN lower(regexp_replace(NULLIF(regexp_replace("prise_type_combo_ccs", '^\s+|\s+$', '', 'g'), ''), '^\s+|\s+$', '', 'g')) IN ('false', '0') THEN false END) AS "prise_type_combo_ccs", (CASE WHEN lower(regexp_replace(NULLIF(regexp_replace("prise_type_chademo", '^\s+|\s+$', '', 'g'), ''), '^\s+|\s+$', '', 'g')) IN ('true', '1') THEN true WHEN lower(regexp_replace(NULLIF(regexp_replace("prise_type_chademo", '^\s+|\s+$', '', 'g'), ''), '^\s+|\s+$', '', 'g')) IN ('false', '0') THEN false END) AS "prise_type_chademo", (CASE WHEN lower(regexp_replace(NULLIF(regexp_replace("prise_type_autre", '^\s+|\s+$', '', 'g'), ''), '^\s+|\s+$', '', 'g')) IN ('true', '1') THEN true WHEN lower(regexp_replace(NULLIF(regexp_replace("prise_type_autre", '^\s+|\s+$', '', 'g'), ''), '^\s+|\s+$', '', 'g')) IN ('false', '0') THEN false END) AS "prise_type_autre", (CASE WHEN lower(regexp_replace(NULLIF(regexp_replace("gratuit", '^\s+|\s+$', '', 'g'), ''), '^\s+|\s+$', '', 'g')) IN ('true', '1') THEN true WHEN lower(regexp_replace(NULLIF(regexp_replace("gratuit", '^\s+|\s+$', '', 'g'), ''), '^\s+|\s+$', '', 'g')) IN ('false', '0') THEN false END) AS "gratuit", (CASE WHEN lower(regexp_replace(NULLIF(regexp_replace("paiement_acte", '^\s+|\s+$', '', 'g'), ''), '^\s+|\s+$', '', 'g')) IN ('true', '1') THEN true WHEN lower(regexp_replace(NULLIF(regexp_replace("paiement_acte", '^\s+|\s+$', '', 'g'), ''), '^\s+|\s+$', '', 'g')) IN ('false', '0') THEN false END) AS "paiement_acte", (CASE WHEN lower(regexp_replace(NULLIF(regexp_replace("paiement_cb", '^\s+|\s+$', '', 'g'), ''), '^\s+|\s+$', '', 'g')) IN ('true', '1') THEN true WHEN lower(regexp_replace(NULLIF(regexp_replace("paiement_cb", '^\s+|\s+$', '', 'g'), ''), '^\s+|\s+$', '', 'g')) IN ('false', '0') THEN false END) AS "paiement_cb", (CASE WHEN lower(regexp_replace(NULLIF(regexp_replace("paiement_autre", '^\s+|\s+$', '', 'g'), ''), '^\s+|\s+$', '', 'g')) IN ('true', '1') THEN true WHEN lower(regexp_replace(NULLIF(regexp_replace("paiement_autre", '^\s+|\s+$', '', 'g'), ''), '^\s+|\s+$', '', 'g')) IN ('false', '0') THEN false END) AS "paiement_autre", "tarification" AS "tarification", "condition_acces" AS "condition_acces", (CASE WHEN lower(regexp_replace(NULLIF(regexp_replace("reservation", '^\s+|\s+$', '', 'g'), ''), '^\s+|\s+$', '', 'g')) IN ('true', '1') THEN true WHEN lower(regexp_replace(NULLIF(regexp_replace("reservation", '^\s+|\s+$', '', 'g'), ''), '^\s+|\s+$', '', 'g')) IN ('false', '0') THEN false END) AS "reservation", "horaires" AS "horaires", "accessibilite_pmr" AS "accessibilite_pmr", "restriction_gabarit" AS "restriction_gabarit", (CASE WHEN lower(regexp_replace(NULLIF(regexp_replace("station_deux_roues", '^\s+|\s+$', '', 'g'), ''), '^\s+|\s+$', '', 'g')) IN ('true', '1') THEN true WHEN lower(regexp_replace(NULLIF(regexp_replace("station_deux_roues", '^\s+|\s+$', '', 'g'), ''), '^\s+|\s+$', '', 'g')) IN ('false', '0') THEN false END) AS "station_deux_roues", "raccordement" AS "raccordement", "num_pdl" AS "num_pdl", (CASE WHEN regexp_matches(NULLIF(regexp_replace("date_mise_en_service", '^\s+|\s+$', '', 'g'), ''), '^\d{4}-\d{2}-\d{2}$') AND NOT regexp_matches(NULLIF(regexp_replace("date_mise_en_service", '^\s+|\s+$', '', 'g'), ''), '^000[0-9]') THEN TRY_CAST(NULLIF(regexp_replace("date_mise_en_service", '^\s+|\s+$', '', 'g'), '') AS DATE) END) AS "date_mise_en_service", "observations" AS "observations", (CASE WHEN regexp_matches(NULLIF(regexp_replace("date_maj", '^\s+|\s+$', '', 'g'), ''), '^\d{4}-\d{2}-\d{2}$') AND NOT regexp_matches(NULLIF(regexp_replace("date_maj", '^\s+|\s+$', '', 'g'), ''), '^000[0-9]') THEN TRY_CAST(NULLIF(regexp_replace("date_maj", '^\s+|\s+$', '', 'g'), '') AS DATE) END) AS "date_maj", (CASE WHEN lower(regexp_replace(NULLIF(regexp_replace("cable_t2_attache", '^\s+|\s+$', '', 'g'), ''), '^\s+|\s+$', '', 'g')) IN ('true', '1') THEN true WHEN lower(regexp_replace(NULLIF(regexp_replace("cable_t2_attache", '^\s+|\s+$', '', 'g'), ''), '^\s+|\s+$', '', 'g')) IN ('false', '0') THEN false END) AS "cable_t2_attache", TRY_CAST(NULLIF(regexp_replace("last_modified", '^\s+|\s+$', '', 'g'), '') AS TIMESTAMPTZ) AS "last_modified", "datagouv_dataset_id" AS "datagouv_dataset_id", "datagouv_resource_id" AS "datagouv_resource_id", "datagouv_organization_or_owner" AS "datagouv_organization_or_owner", (CASE WHEN regexp_matches(replace(regexp_replace(NULLIF(regexp_replace("consolidated_longitude", '^\s+|\s+$', '', 'g'), ''), '^\s+|\s+$', '', 'g'), ',', '.'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN TRY_CAST(replace(regexp_replace(NULLIF(regexp_replace("consolidated_longitude", '^\s+|\s+$', '', 'g'), ''), '^\s+|\s+$', '', 'g'), ',', '.') AS DOUBLE) END) AS "consolidated_longitude", (CASE WHEN regexp_matches(replace(regexp_replace(NULLIF(regexp_replace("consolidated_latitude", '^\s+|\s+$', '', 'g'), ''), '^\s+|\s+$', '', 'g'), ',', '.'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN TRY_CAST(replace(regexp_replace(NULLIF(regexp_replace("consolidated_latitude", '^\s+|\s+$', '', 'g'), ''), '^\s+|\s+$', '', 'g'), ',', '.') AS DOUBLE) END) AS "consolidated_latitude", "consolidated_code_postal" AS "consolidated_code_postal", "consolidated_commune" AS "consolidated_commune", (CASE WHEN lower(regexp_replace(NULLIF(regexp_replace("consolidated_is_lon_lat_correct", '^\s+|\s+$', '', 'g'), ''), '^\s+|\s+$', '', 'g')) IN ('true', '1') THEN true WHEN lower(regexp_replace(NULLIF(regexp_replace("consolidated_is_lon_lat_correct", '^\s+|\s+$', '', 'g'), ''), '^\s+|\s+$', '', 'g')) IN ('false', '0') THEN false END) AS "consolidated_is_lon_lat_correct", (CASE WHEN lower(regexp_replace(NULLIF(regexp_replace("consolidated_is_code_insee_verified", '^\s+|\s+$', '', 'g'), ''), '^\s+|\s+$', '', 'g')) IN ('true', '1') THEN true WHEN lower(regexp_replace(NULLIF(regexp_replace("consolidated_is_code_insee_verified", '^\s+|\s+$', '', 'g'), ''), '^\s+|\s+$', '', 'g')) IN ('false', '0') THEN false END) AS "consolidated_is_code_insee_verified" FROM irve_points
