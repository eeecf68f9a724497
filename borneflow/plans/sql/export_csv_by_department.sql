SELECT NULLIF(l."nom_amenageur", '') AS "nom_amenageur", NULLIF(l."siren_amenageur", '') AS "siren_amenageur", NULLIF(l."contact_amenageur", '') AS "contact_amenageur", NULLIF(l."nom_operateur", '') AS "nom_operateur", NULLIF(l."contact_operateur", '') AS "contact_operateur", NULLIF(l."telephone_operateur", '') AS "telephone_operateur", NULLIF(l."nom_enseigne", '') AS "nom_enseigne", NULLIF(l."id_station_itinerance", '') AS "id_station_itinerance", NULLIF(l."id_station_local", '') AS "id_station_local", NULLIF(l."nom_station", '') AS "nom_station", NULLIF(l."implantation_station", '') AS "implantation_station", NULLIF(l."adresse_station", '') AS "adresse_station", NULLIF(l."code_insee_commune", '') AS "code_insee_commune", NULLIF(l."coordonneesXY", '') AS "coordonneesXY", NULLIF(l."nbre_pdc", '') AS "nbre_pdc", NULLIF(l."id_pdc_itinerance", '') AS "id_pdc_itinerance", NULLIF(l."id_pdc_local", '') AS "id_pdc_local", NULLIF(l."puissance_nominale", '') AS "puissance_nominale", NULLIF(l."prise_type_ef", '') AS "prise_type_ef", NULLIF(l."prise_type_2", '') AS "prise_type_2", NULLIF(l."prise_type_combo_ccs", '') AS "prise_type_combo_ccs", NULLIF(l."prise_type_chademo", '') AS "prise_type_chademo", NULLIF(l."prise_type_autre", '') AS "prise_type_autre", NULLIF(l."gratuit", '') AS "gratuit", NULLIF(l."paiement_acte", '') AS "paiement_acte", NULLIF(l."paiement_cb", '') AS "paiement_cb", NULLIF(l."paiement_autre", '') AS "paiement_autre", NULLIF(l."tarification", '') AS "tarification", NULLIF(l."condition_acces", '') AS "condition_acces", NULLIF(l."reservation", '') AS "reservation", NULLIF(l."horaires", '') AS "horaires", NULLIF(l."accessibilite_pmr", '') AS "accessibilite_pmr", NULLIF(l."restriction_gabarit", '') AS "restriction_gabarit", NULLIF(l."station_deux_roues", '') AS "station_deux_roues", NULLIF(l."raccordement", '') AS "raccordement", NULLIF(l."num_pdl", '') AS "num_pdl", NULLIF(l."date_mise_en_service", '') AS "date_mise_en_service", NULLIF(l."observations", '') AS "observations", NULLIF(l."date_maj", '') AS "date_maj", NULLIF(l."cable_t2_attache", '') AS "cable_t2_attache", NULLIF(l."last_modified", '') AS "last_modified", NULLIF(l."datagouv_dataset_id", '') AS "datagouv_dataset_id", NULLIF(l."datagouv_resource_id", '') AS "datagouv_resource_id", NULLIF(l."datagouv_organization_or_owner", '') AS "datagouv_organization_or_owner", NULLIF(l."consolidated_longitude", '') AS "consolidated_longitude", NULLIF(l."consolidated_latitude", '') AS "consolidated_latitude", NULLIF(l."consolidated_code_postal", '') AS "consolidated_code_postal", NULLIF(l."consolidated_commune", '') AS "consolidated_commune", NULLIF(l."consolidated_is_lon_lat_correct", '') AS "consolidated_is_lon_lat_correct", NULLIF(l."consolidated_is_code_insee_verified", '') AS "consolidated_is_code_insee_verified", c.code_departement FROM (SELECT * EXCLUDE (_rn) FROM (
  SELECT *, count(*) OVER (PARTITION BY id_pdc_itinerance) AS n_versions,
    row_number() OVER (PARTITION BY id_pdc_itinerance ORDER BY TRY_CAST(last_modified AS TIMESTAMPTZ) DESC NULLS LAST, "nom_amenageur" DESC NULLS LAST, "siren_amenageur" DESC NULLS LAST, "contact_amenageur" DESC NULLS LAST, "nom_operateur" DESC NULLS LAST, "contact_operateur" DESC NULLS LAST, "telephone_operateur" DESC NULLS LAST, "nom_enseigne" DESC NULLS LAST, "id_station_itinerance" DESC NULLS LAST, "id_station_local" DESC NULLS LAST, "nom_station" DESC NULLS LAST, "implantation_station" DESC NULLS LAST, "adresse_station" DESC NULLS LAST, "code_insee_commune" DESC NULLS LAST, "coordonneesXY" DESC NULLS LAST, "nbre_pdc" DESC NULLS LAST, "id_pdc_itinerance" DESC NULLS LAST, "id_pdc_local" DESC NULLS LAST, "puissance_nominale" DESC NULLS LAST, "prise_type_ef" DESC NULLS LAST, "prise_type_2" DESC NULLS LAST, "prise_type_combo_ccs" DESC NULLS LAST, "prise_type_chademo" DESC NULLS LAST, "prise_type_autre" DESC NULLS LAST, "gratuit" DESC NULLS LAST, "paiement_acte" DESC NULLS LAST, "paiement_cb" DESC NULLS LAST, "paiement_autre" DESC NULLS LAST, "tarification" DESC NULLS LAST, "condition_acces" DESC NULLS LAST, "reservation" DESC NULLS LAST, "horaires" DESC NULLS LAST, "accessibilite_pmr" DESC NULLS LAST, "restriction_gabarit" DESC NULLS LAST, "station_deux_roues" DESC NULLS LAST, "raccordement" DESC NULLS LAST, "num_pdl" DESC NULLS LAST, "date_mise_en_service" DESC NULLS LAST, "observations" DESC NULLS LAST, "date_maj" DESC NULLS LAST, "cable_t2_attache" DESC NULLS LAST, "last_modified" DESC NULLS LAST, "datagouv_dataset_id" DESC NULLS LAST, "datagouv_resource_id" DESC NULLS LAST, "datagouv_organization_or_owner" DESC NULLS LAST, "consolidated_longitude" DESC NULLS LAST, "consolidated_latitude" DESC NULLS LAST, "consolidated_code_postal" DESC NULLS LAST, "consolidated_commune" DESC NULLS LAST, "consolidated_is_lon_lat_correct" DESC NULLS LAST, "consolidated_is_code_insee_verified" DESC NULLS LAST) AS _rn
  FROM irve_points WHERE (id_pdc_itinerance IS NOT NULL AND lower(id_pdc_itinerance) <> 'non concerné')
) WHERE _rn = 1) l JOIN communes c ON regexp_replace(l.code_insee_commune, '^\s+|\s+$', '', 'g') = c.code_insee
