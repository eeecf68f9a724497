SELECT CAST(1 AS INTEGER) AS position, 'nom_amenageur' AS column_name, count(*) FILTER (WHERE "nom_amenageur" IS NULL) AS n_null, count(*) FILTER (WHERE regexp_replace("nom_amenageur", '^\s+|\s+$', '', 'g') = '') AS n_blank, (count(*) FILTER (WHERE "nom_amenageur" IS NULL) + count(*) FILTER (WHERE regexp_replace("nom_amenageur", '^\s+|\s+$', '', 'g') = '')) / count(*) AS empty_share FROM irve_points
UNION ALL
SELECT CAST(2 AS INTEGER) AS position, 'siren_amenageur' AS column_name, count(*) FILTER (WHERE "siren_amenageur" IS NULL) AS n_null, count(*) FILTER (WHERE regexp_replace("siren_amenageur", '^\s+|\s+$', '', 'g') = '') AS n_blank, (count(*) FILTER (WHERE "siren_amenageur" IS NULL) + count(*) FILTER (WHERE regexp_replace("siren_amenageur", '^\s+|\s+$', '', 'g') = '')) / count(*) AS empty_share FROM irve_points
UNION ALL
SELECT CAST(3 AS INTEGER) AS position, 'contact_amenageur' AS column_name, count(*) FILTER (WHERE "contact_amenageur" IS NULL) AS n_null, count(*) FILTER (WHERE regexp_replace("contact_amenageur", '^\s+|\s+$', '', 'g') = '') AS n_blank, (count(*) FILTER (WHERE "contact_amenageur" IS NULL) + count(*) FILTER (WHERE regexp_replace("contact_amenageur", '^\s+|\s+$', '', 'g') = '')) / count(*) AS empty_share FROM irve_points
UNION ALL
SELECT CAST(4 AS INTEGER) AS position, 'nom_operateur' AS column_name, count(*) FILTER (WHERE "nom_operateur" IS NULL) AS n_null, count(*) FILTER (WHERE regexp_replace("nom_operateur", '^\s+|\s+$', '', 'g') = '') AS n_blank, (count(*) FILTER (WHERE "nom_operateur" IS NULL) + count(*) FILTER (WHERE regexp_replace("nom_operateur", '^\s+|\s+$', '', 'g') = '')) / count(*) AS empty_share FROM irve_points
UNION ALL
SELECT CAST(5 AS INTEGER) AS position, 'contact_operateur' AS column_name, count(*) FILTER (WHERE "contact_operateur" IS NULL) AS n_null, count(*) FILTER (WHERE regexp_replace("contact_operateur", '^\s+|\s+$', '', 'g') = '') AS n_blank, (count(*) FILTER (WHERE "contact_operateur" IS NULL) + count(*) FILTER (WHERE regexp_replace("contact_operateur", '^\s+|\s+$', '', 'g') = '')) / count(*) AS empty_share FROM irve_points
UNION ALL
SELECT CAST(6 AS INTEGER) AS position, 'telephone_operateur' AS column_name, count(*) FILTER (WHERE "telephone_operateur" IS NULL) AS n_null, count(*) FILTER (WHERE regexp_replace("telephone_operateur", '^\s+|\s+$', '', 'g') = '') AS n_blank, (count(*) FILTER (WHERE "telephone_operateur" IS NULL) + count(*) FILTER (WHERE regexp_replace("telephone_operateur", '^\s+|\s+$', '', 'g') = '')) / count(*) AS empty_share FROM irve_points
UNION ALL
SELECT CAST(7 AS INTEGER) AS position, 'nom_enseigne' AS column_name, count(*) FILTER (WHERE "nom_enseigne" IS NULL) AS n_null, count(*) FILTER (WHERE regexp_replace("nom_enseigne", '^\s+|\s+$', '', 'g') = '') AS n_blank, (count(*) FILTER (WHERE "nom_enseigne" IS NULL) + count(*) FILTER (WHERE regexp_replace("nom_enseigne", '^\s+|\s+$', '', 'g') = '')) / count(*) AS empty_share FROM irve_points
UNION ALL
SELECT CAST(8 AS INTEGER) AS position, 'id_station_itinerance' AS column_name, count(*) FILTER (WHERE "id_station_itinerance" IS NULL) AS n_null, count(*) FILTER (WHERE regexp_replace("id_station_itinerance", '^\s+|\s+$', '', 'g') = '') AS n_blank, (count(*) FILTER (WHERE "id_station_itinerance" IS NULL) + count(*) FILTER (WHERE regexp_replace("id_station_itinerance", '^\s+|\s+$', '', 'g') = '')) / count(*) AS empty_share FROM irve_points
UNION ALL
SELECT CAST(9 AS INTEGER) AS position, 'id_station_local' AS column_name, count(*) FILTER (WHERE "id_station_local" IS NULL) AS n_null, count(*) FILTER (WHERE regexp_replace("id_station_local", '^\s+|\s+$', '', 'g') = '') AS n_blank, (count(*) FILTER (WHERE "id_station_local" IS NULL) + count(*) FILTER (WHERE regexp_replace("id_station_local", '^\s+|\s+$', '', 'g') = '')) / count(*) AS empty_share FROM irve_points
UNION ALL
SELECT CAST(10 AS INTEGER) AS position, 'nom_station' AS column_name, count(*) FILTER (WHERE "nom_station" IS NULL) AS n_null, count(*) FILTER (WHERE regexp_replace("nom_station", '^\s+|\s+$', '', 'g') = '') AS n_blank, (count(*) FILTER (WHERE "nom_station" IS NULL) + count(*) FILTER (WHERE regexp_replace("nom_station", '^\s+|\s+$', '', 'g') = '')) / count(*) AS empty_share FROM irve_points
UNION ALL
SELECT CAST(11 AS INTEGER) AS position, 'implantation_station' AS column_name, count(*) FILTER (WHERE "implantation_station" IS NULL) AS n_null, count(*) FILTER (WHERE regexp_replace("implantation_station", '^\s+|\s+$', '', 'g') = '') AS n_blank, (count(*) FILTER (WHERE "implantation_station" IS NULL) + count(*) FILTER (WHERE regexp_replace("implantation_station", '^\s+|\s+$', '', 'g') = '')) / count(*) AS empty_share FROM irve_points
UNION ALL
SELECT CAST(12 AS INTEGER) AS position, 'adresse_station' AS column_name, count(*) FILTER (WHERE "adresse_station" IS NULL) AS n_null, count(*) FILTER (WHERE regexp_replace("adresse_station", '^\s+|\s+$', '', 'g') = '') AS n_blank, (count(*) FILTER (WHERE "adresse_station" IS NULL) + count(*) FILTER (WHERE regexp_replace("adresse_station", '^\s+|\s+$', '', 'g') = '')) / count(*) AS empty_share FROM irve_points
UNION ALL
SELECT CAST(13 AS INTEGER) AS position, 'code_insee_commune' AS column_name, count(*) FILTER (WHERE "code_insee_commune" IS NULL) AS n_null, count(*) FILTER (WHERE regexp_replace("code_insee_commune", '^\s+|\s+$', '', 'g') = '') AS n_blank, (count(*) FILTER (WHERE "code_insee_commune" IS NULL) + count(*) FILTER (WHERE regexp_replace("code_insee_commune", '^\s+|\s+$', '', 'g') = '')) / count(*) AS empty_share FROM irve_points
UNION ALL
SELECT CAST(14 AS INTEGER) AS position, 'coordonneesXY' AS column_name, count(*) FILTER (WHERE "coordonneesXY" IS NULL) AS n_null, count(*) FILTER (WHERE regexp_replace("coordonneesXY", '^\s+|\s+$', '', 'g') = '') AS n_blank, (count(*) FILTER (WHERE "coordonneesXY" IS NULL) + count(*) FILTER (WHERE regexp_replace("coordonneesXY", '^\s+|\s+$', '', 'g') = '')) / count(*) AS empty_share FROM irve_points
UNION ALL
SELECT CAST(15 AS INTEGER) AS position, 'nbre_pdc' AS column_name, count(*) FILTER (WHERE "nbre_pdc" IS NULL) AS n_null, count(*) FILTER (WHERE regexp_replace("nbre_pdc", '^\s+|\s+$', '', 'g') = '') AS n_blank, (count(*) FILTER (WHERE "nbre_pdc" IS NULL) + count(*) FILTER (WHERE regexp_replace("nbre_pdc", '^\s+|\s+$', '', 'g') = '')) / count(*) AS empty_share FROM irve_points
UNION ALL
SELECT CAST(16 AS INTEGER) AS position, 'id_pdc_itinerance' AS column_name, count(*) FILTER (WHERE "id_pdc_itinerance" IS NULL) AS n_null, count(*) FILTER (WHERE regexp_replace("id_pdc_itinerance", '^\s+|\s+$', '', 'g') = '') AS n_blank, (count(*) FILTER (WHERE "id_pdc_itinerance" IS NULL) + count(*) FILTER (WHERE regexp_replace("id_pdc_itinerance", '^\s+|\s+$', '', 'g') = '')) / count(*) AS empty_share FROM irve_points
UNION ALL
SELECT CAST(17 AS INTEGER) AS position, 'id_pdc_local' AS column_name, count(*) FILTER (WHERE "id_pdc_local" IS NULL) AS n_null, count(*) FILTER (WHERE regexp_replace("id_pdc_local", '^\s+|\s+$', '', 'g') = '') AS n_blank, (count(*) FILTER (WHERE "id_pdc_local" IS NULL) + count(*) FILTER (WHERE regexp_replace("id_pdc_local", '^\s+|\s+$', '', 'g') = '')) / count(*) AS empty_share FROM irve_points
UNION ALL
SELECT CAST(18 AS INTEGER) AS position, 'puissance_nominale' AS column_name, count(*) FILTER (WHERE "puissance_nominale" IS NULL) AS n_null, count(*) FILTER (WHERE regexp_replace("puissance_nominale", '^\s+|\s+$', '', 'g') = '') AS n_blank, (count(*) FILTER (WHERE "puissance_nominale" IS NULL) + count(*) FILTER (WHERE regexp_replace("puissance_nominale", '^\s+|\s+$', '', 'g') = '')) / count(*) AS empty_share FROM irve_points
UNION ALL
SELECT CAST(19 AS INTEGER) AS position, 'prise_type_ef' AS column_name, count(*) FILTER (WHERE "prise_type_ef" IS NULL) AS n_null, count(*) FILTER (WHERE regexp_replace("prise_type_ef", '^\s+|\s+$', '', 'g') = '') AS n_blank, (count(*) FILTER (WHERE "prise_type_ef" IS NULL) + count(*) FILTER (WHERE regexp_replace("prise_type_ef", '^\s+|\s+$', '', 'g') = '')) / count(*) AS empty_share FROM irve_points
UNION ALL
SELECT CAST(20 AS INTEGER) AS position, 'prise_type_2' AS column_name, count(*) FILTER (WHERE "prise_type_2" IS NULL) AS n_null, count(*) FILTER (WHERE regexp_replace("prise_type_2", '^\s+|\s+$', '', 'g') = '') AS n_blank, (count(*) FILTER (WHERE "prise_type_2" IS NULL) + count(*) FILTER (WHERE regexp_replace("prise_type_2", '^\s+|\s+$', '', 'g') = '')) / count(*) AS empty_share FROM irve_points
UNION ALL
SELECT CAST(21 AS INTEGER) AS position, 'prise_type_combo_ccs' AS column_name, count(*) FILTER (WHERE "prise_type_combo_ccs" IS NULL) AS n_null, count(*) FILTER (WHERE regexp_replace("prise_type_combo_ccs", '^\s+|\s+$', '', 'g') = '') AS n_blank, (count(*) FILTER (WHERE "prise_type_combo_ccs" IS NULL) + count(*) FILTER (WHERE regexp_replace("prise_type_combo_ccs", '^\s+|\s+$', '', 'g') = '')) / count(*) AS empty_share FROM irve_points
UNION ALL
SELECT CAST(22 AS INTEGER) AS position, 'prise_type_chademo' AS column_name, count(*) FILTER (WHERE "prise_type_chademo" IS NULL) AS n_null, count(*) FILTER (WHERE regexp_replace("prise_type_chademo", '^\s+|\s+$', '', 'g') = '') AS n_blank, (count(*) FILTER (WHERE "prise_type_chademo" IS NULL) + count(*) FILTER (WHERE regexp_replace("prise_type_chademo", '^\s+|\s+$', '', 'g') = '')) / count(*) AS empty_share FROM irve_points
UNION ALL
SELECT CAST(23 AS INTEGER) AS position, 'prise_type_autre' AS column_name, count(*) FILTER (WHERE "prise_type_autre" IS NULL) AS n_null, count(*) FILTER (WHERE regexp_replace("prise_type_autre", '^\s+|\s+$', '', 'g') = '') AS n_blank, (count(*) FILTER (WHERE "prise_type_autre" IS NULL) + count(*) FILTER (WHERE regexp_replace("prise_type_autre", '^\s+|\s+$', '', 'g') = '')) / count(*) AS empty_share FROM irve_points
UNION ALL
SELECT CAST(24 AS INTEGER) AS position, 'gratuit' AS column_name, count(*) FILTER (WHERE "gratuit" IS NULL) AS n_null, count(*) FILTER (WHERE regexp_replace("gratuit", '^\s+|\s+$', '', 'g') = '') AS n_blank, (count(*) FILTER (WHERE "gratuit" IS NULL) + count(*) FILTER (WHERE regexp_replace("gratuit", '^\s+|\s+$', '', 'g') = '')) / count(*) AS empty_share FROM irve_points
UNION ALL
SELECT CAST(25 AS INTEGER) AS position, 'paiement_acte' AS column_name, count(*) FILTER (WHERE "paiement_acte" IS NULL) AS n_null, count(*) FILTER (WHERE regexp_replace("paiement_acte", '^\s+|\s+$', '', 'g') = '') AS n_blank, (count(*) FILTER (WHERE "paiement_acte" IS NULL) + count(*) FILTER (WHERE regexp_replace("paiement_acte", '^\s+|\s+$', '', 'g') = '')) / count(*) AS empty_share FROM irve_points
UNION ALL
SELECT CAST(26 AS INTEGER) AS position, 'paiement_cb' AS column_name, count(*) FILTER (WHERE "paiement_cb" IS NULL) AS n_null, count(*) FILTER (WHERE regexp_replace("paiement_cb", '^\s+|\s+$', '', 'g') = '') AS n_blank, (count(*) FILTER (WHERE "paiement_cb" IS NULL) + count(*) FILTER (WHERE regexp_replace("paiement_cb", '^\s+|\s+$', '', 'g') = '')) / count(*) AS empty_share FROM irve_points
UNION ALL
SELECT CAST(27 AS INTEGER) AS position, 'paiement_autre' AS column_name, count(*) FILTER (WHERE "paiement_autre" IS NULL) AS n_null, count(*) FILTER (WHERE regexp_replace("paiement_autre", '^\s+|\s+$', '', 'g') = '') AS n_blank, (count(*) FILTER (WHERE "paiement_autre" IS NULL) + count(*) FILTER (WHERE regexp_replace("paiement_autre", '^\s+|\s+$', '', 'g') = '')) / count(*) AS empty_share FROM irve_points
UNION ALL
SELECT CAST(28 AS INTEGER) AS position, 'tarification' AS column_name, count(*) FILTER (WHERE "tarification" IS NULL) AS n_null, count(*) FILTER (WHERE regexp_replace("tarification", '^\s+|\s+$', '', 'g') = '') AS n_blank, (count(*) FILTER (WHERE "tarification" IS NULL) + count(*) FILTER (WHERE regexp_replace("tarification", '^\s+|\s+$', '', 'g') = '')) / count(*) AS empty_share FROM irve_points
UNION ALL
SELECT CAST(29 AS INTEGER) AS position, 'condition_acces' AS column_name, count(*) FILTER (WHERE "condition_acces" IS NULL) AS n_null, count(*) FILTER (WHERE regexp_replace("condition_acces", '^\s+|\s+$', '', 'g') = '') AS n_blank, (count(*) FILTER (WHERE "condition_acces" IS NULL) + count(*) FILTER (WHERE regexp_replace("condition_acces", '^\s+|\s+$', '', 'g') = '')) / count(*) AS empty_share FROM irve_points
UNION ALL
SELECT CAST(30 AS INTEGER) AS position, 'reservation' AS column_name, count(*) FILTER (WHERE "reservation" IS NULL) AS n_null, count(*) FILTER (WHERE regexp_replace("reservation", '^\s+|\s+$', '', 'g') = '') AS n_blank, (count(*) FILTER (WHERE "reservation" IS NULL) + count(*) FILTER (WHERE regexp_replace("reservation", '^\s+|\s+$', '', 'g') = '')) / count(*) AS empty_share FROM irve_points
UNION ALL
SELECT CAST(31 AS INTEGER) AS position, 'horaires' AS column_name, count(*) FILTER (WHERE "horaires" IS NULL) AS n_null, count(*) FILTER (WHERE regexp_replace("horaires", '^\s+|\s+$', '', 'g') = '') AS n_blank, (count(*) FILTER (WHERE "horaires" IS NULL) + count(*) FILTER (WHERE regexp_replace("horaires", '^\s+|\s+$', '', 'g') = '')) / count(*) AS empty_share FROM irve_points
UNION ALL
SELECT CAST(32 AS INTEGER) AS position, 'accessibilite_pmr' AS column_name, count(*) FILTER (WHERE "accessibilite_pmr" IS NULL) AS n_null, count(*) FILTER (WHERE regexp_replace("accessibilite_pmr", '^\s+|\s+$', '', 'g') = '') AS n_blank, (count(*) FILTER (WHERE "accessibilite_pmr" IS NULL) + count(*) FILTER (WHERE regexp_replace("accessibilite_pmr", '^\s+|\s+$', '', 'g') = '')) / count(*) AS empty_share FROM irve_points
UNION ALL
SELECT CAST(33 AS INTEGER) AS position, 'restriction_gabarit' AS column_name, count(*) FILTER (WHERE "restriction_gabarit" IS NULL) AS n_null, count(*) FILTER (WHERE regexp_replace("restriction_gabarit", '^\s+|\s+$', '', 'g') = '') AS n_blank, (count(*) FILTER (WHERE "restriction_gabarit" IS NULL) + count(*) FILTER (WHERE regexp_replace("restriction_gabarit", '^\s+|\s+$', '', 'g') = '')) / count(*) AS empty_share FROM irve_points
UNION ALL
SELECT CAST(34 AS INTEGER) AS position, 'station_deux_roues' AS column_name, count(*) FILTER (WHERE "station_deux_roues" IS NULL) AS n_null, count(*) FILTER (WHERE regexp_replace("station_deux_roues", '^\s+|\s+$', '', 'g') = '') AS n_blank, (count(*) FILTER (WHERE "station_deux_roues" IS NULL) + count(*) FILTER (WHERE regexp_replace("station_deux_roues", '^\s+|\s+$', '', 'g') = '')) / count(*) AS empty_share FROM irve_points
UNION ALL
SELECT CAST(35 AS INTEGER) AS position, 'raccordement' AS column_name, count(*) FILTER (WHERE "raccordement" IS NULL) AS n_null, count(*) FILTER (WHERE regexp_replace("raccordement", '^\s+|\s+$', '', 'g') = '') AS n_blank, (count(*) FILTER (WHERE "raccordement" IS NULL) + count(*) FILTER (WHERE regexp_replace("raccordement", '^\s+|\s+$', '', 'g') = '')) / count(*) AS empty_share FROM irve_points
UNION ALL
SELECT CAST(36 AS INTEGER) AS position, 'num_pdl' AS column_name, count(*) FILTER (WHERE "num_pdl" IS NULL) AS n_null, count(*) FILTER (WHERE regexp_replace("num_pdl", '^\s+|\s+$', '', 'g') = '') AS n_blank, (count(*) FILTER (WHERE "num_pdl" IS NULL) + count(*) FILTER (WHERE regexp_replace("num_pdl", '^\s+|\s+$', '', 'g') = '')) / count(*) AS empty_share FROM irve_points
UNION ALL
SELECT CAST(37 AS INTEGER) AS position, 'date_mise_en_service' AS column_name, count(*) FILTER (WHERE "date_mise_en_service" IS NULL) AS n_null, count(*) FILTER (WHERE regexp_replace("date_mise_en_service", '^\s+|\s+$', '', 'g') = '') AS n_blank, (count(*) FILTER (WHERE "date_mise_en_service" IS NULL) + count(*) FILTER (WHERE regexp_replace("date_mise_en_service", '^\s+|\s+$', '', 'g') = '')) / count(*) AS empty_share FROM irve_points
UNION ALL
SELECT CAST(38 AS INTEGER) AS position, 'observations' AS column_name, count(*) FILTER (WHERE "observations" IS NULL) AS n_null, count(*) FILTER (WHERE regexp_replace("observations", '^\s+|\s+$', '', 'g') = '') AS n_blank, (count(*) FILTER (WHERE "observations" IS NULL) + count(*) FILTER (WHERE regexp_replace("observations", '^\s+|\s+$', '', 'g') = '')) / count(*) AS empty_share FROM irve_points
UNION ALL
SELECT CAST(39 AS INTEGER) AS position, 'date_maj' AS column_name, count(*) FILTER (WHERE "date_maj" IS NULL) AS n_null, count(*) FILTER (WHERE regexp_replace("date_maj", '^\s+|\s+$', '', 'g') = '') AS n_blank, (count(*) FILTER (WHERE "date_maj" IS NULL) + count(*) FILTER (WHERE regexp_replace("date_maj", '^\s+|\s+$', '', 'g') = '')) / count(*) AS empty_share FROM irve_points
UNION ALL
SELECT CAST(40 AS INTEGER) AS position, 'cable_t2_attache' AS column_name, count(*) FILTER (WHERE "cable_t2_attache" IS NULL) AS n_null, count(*) FILTER (WHERE regexp_replace("cable_t2_attache", '^\s+|\s+$', '', 'g') = '') AS n_blank, (count(*) FILTER (WHERE "cable_t2_attache" IS NULL) + count(*) FILTER (WHERE regexp_replace("cable_t2_attache", '^\s+|\s+$', '', 'g') = '')) / count(*) AS empty_share FROM irve_points
UNION ALL
SELECT CAST(41 AS INTEGER) AS position, 'last_modified' AS column_name, count(*) FILTER (WHERE "last_modified" IS NULL) AS n_null, count(*) FILTER (WHERE regexp_replace("last_modified", '^\s+|\s+$', '', 'g') = '') AS n_blank, (count(*) FILTER (WHERE "last_modified" IS NULL) + count(*) FILTER (WHERE regexp_replace("last_modified", '^\s+|\s+$', '', 'g') = '')) / count(*) AS empty_share FROM irve_points
UNION ALL
SELECT CAST(42 AS INTEGER) AS position, 'datagouv_dataset_id' AS column_name, count(*) FILTER (WHERE "datagouv_dataset_id" IS NULL) AS n_null, count(*) FILTER (WHERE regexp_replace("datagouv_dataset_id", '^\s+|\s+$', '', 'g') = '') AS n_blank, (count(*) FILTER (WHERE "datagouv_dataset_id" IS NULL) + count(*) FILTER (WHERE regexp_replace("datagouv_dataset_id", '^\s+|\s+$', '', 'g') = '')) / count(*) AS empty_share FROM irve_points
UNION ALL
SELECT CAST(43 AS INTEGER) AS position, 'datagouv_resource_id' AS column_name, count(*) FILTER (WHERE "datagouv_resource_id" IS NULL) AS n_null, count(*) FILTER (WHERE regexp_replace("datagouv_resource_id", '^\s+|\s+$', '', 'g') = '') AS n_blank, (count(*) FILTER (WHERE "datagouv_resource_id" IS NULL) + count(*) FILTER (WHERE regexp_replace("datagouv_resource_id", '^\s+|\s+$', '', 'g') = '')) / count(*) AS empty_share FROM irve_points
UNION ALL
SELECT CAST(44 AS INTEGER) AS position, 'datagouv_organization_or_owner' AS column_name, count(*) FILTER (WHERE "datagouv_organization_or_owner" IS NULL) AS n_null, count(*) FILTER (WHERE regexp_replace("datagouv_organization_or_owner", '^\s+|\s+$', '', 'g') = '') AS n_blank, (count(*) FILTER (WHERE "datagouv_organization_or_owner" IS NULL) + count(*) FILTER (WHERE regexp_replace("datagouv_organization_or_owner", '^\s+|\s+$', '', 'g') = '')) / count(*) AS empty_share FROM irve_points
UNION ALL
SELECT CAST(45 AS INTEGER) AS position, 'consolidated_longitude' AS column_name, count(*) FILTER (WHERE "consolidated_longitude" IS NULL) AS n_null, count(*) FILTER (WHERE regexp_replace("consolidated_longitude", '^\s+|\s+$', '', 'g') = '') AS n_blank, (count(*) FILTER (WHERE "consolidated_longitude" IS NULL) + count(*) FILTER (WHERE regexp_replace("consolidated_longitude", '^\s+|\s+$', '', 'g') = '')) / count(*) AS empty_share FROM irve_points
UNION ALL
SELECT CAST(46 AS INTEGER) AS position, 'consolidated_latitude' AS column_name, count(*) FILTER (WHERE "consolidated_latitude" IS NULL) AS n_null, count(*) FILTER (WHERE regexp_replace("consolidated_latitude", '^\s+|\s+$', '', 'g') = '') AS n_blank, (count(*) FILTER (WHERE "consolidated_latitude" IS NULL) + count(*) FILTER (WHERE regexp_replace("consolidated_latitude", '^\s+|\s+$', '', 'g') = '')) / count(*) AS empty_share FROM irve_points
UNION ALL
SELECT CAST(47 AS INTEGER) AS position, 'consolidated_code_postal' AS column_name, count(*) FILTER (WHERE "consolidated_code_postal" IS NULL) AS n_null, count(*) FILTER (WHERE regexp_replace("consolidated_code_postal", '^\s+|\s+$', '', 'g') = '') AS n_blank, (count(*) FILTER (WHERE "consolidated_code_postal" IS NULL) + count(*) FILTER (WHERE regexp_replace("consolidated_code_postal", '^\s+|\s+$', '', 'g') = '')) / count(*) AS empty_share FROM irve_points
UNION ALL
SELECT CAST(48 AS INTEGER) AS position, 'consolidated_commune' AS column_name, count(*) FILTER (WHERE "consolidated_commune" IS NULL) AS n_null, count(*) FILTER (WHERE regexp_replace("consolidated_commune", '^\s+|\s+$', '', 'g') = '') AS n_blank, (count(*) FILTER (WHERE "consolidated_commune" IS NULL) + count(*) FILTER (WHERE regexp_replace("consolidated_commune", '^\s+|\s+$', '', 'g') = '')) / count(*) AS empty_share FROM irve_points
UNION ALL
SELECT CAST(49 AS INTEGER) AS position, 'consolidated_is_lon_lat_correct' AS column_name, count(*) FILTER (WHERE "consolidated_is_lon_lat_correct" IS NULL) AS n_null, count(*) FILTER (WHERE regexp_replace("consolidated_is_lon_lat_correct", '^\s+|\s+$', '', 'g') = '') AS n_blank, (count(*) FILTER (WHERE "consolidated_is_lon_lat_correct" IS NULL) + count(*) FILTER (WHERE regexp_replace("consolidated_is_lon_lat_correct", '^\s+|\s+$', '', 'g') = '')) / count(*) AS empty_share FROM irve_points
UNION ALL
SELECT CAST(50 AS INTEGER) AS position, 'consolidated_is_code_insee_verified' AS column_name, count(*) FILTER (WHERE "consolidated_is_code_insee_verified" IS NULL) AS n_null, count(*) FILTER (WHERE regexp_replace("consolidated_is_code_insee_verified", '^\s+|\s+$', '', 'g') = '') AS n_blank, (count(*) FILTER (WHERE "consolidated_is_code_insee_verified" IS NULL) + count(*) FILTER (WHERE regexp_replace("consolidated_is_code_insee_verified", '^\s+|\s+$', '', 'g') = '')) / count(*) AS empty_share FROM irve_points
