SELECT id_pdc_itinerance, nom_operateur, "coordonneesXY", consolidated_commune FROM irve_points UNION ALL SELECT id_pdc_itinerance, nom_operateur, "coordonneesXY", consolidated_commune FROM irve_updates
