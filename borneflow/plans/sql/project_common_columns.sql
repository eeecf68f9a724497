SELECT "nom_operateur", "id_station_itinerance", "nom_station", "adresse_station", "code_insee_commune", "coordonneesXY", "nbre_pdc", "id_pdc_itinerance", "puissance_nominale", "prise_type_2", "prise_type_combo_ccs", "gratuit", "horaires", "accessibilite_pmr", "date_mise_en_service", "date_maj", "consolidated_commune" FROM irve_points
