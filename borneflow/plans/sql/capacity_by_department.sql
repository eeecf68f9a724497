SELECT c.code_departement, count(*) AS n_points, count((CASE WHEN (CASE WHEN regexp_matches(replace(regexp_replace(p.puissance_nominale, '^\s+|\s+$', '', 'g'), ',', '.'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN TRY_CAST(replace(regexp_replace(p.puissance_nominale, '^\s+|\s+$', '', 'g'), ',', '.') AS DOUBLE) END) > 0 THEN (CASE WHEN regexp_matches(replace(regexp_replace(p.puissance_nominale, '^\s+|\s+$', '', 'g'), ',', '.'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN TRY_CAST(replace(regexp_replace(p.puissance_nominale, '^\s+|\s+$', '', 'g'), ',', '.') AS DOUBLE) END) END)) AS n_with_power, sum((CASE WHEN (CASE WHEN regexp_matches(replace(regexp_replace(p.puissance_nominale, '^\s+|\s+$', '', 'g'), ',', '.'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN TRY_CAST(replace(regexp_replace(p.puissance_nominale, '^\s+|\s+$', '', 'g'), ',', '.') AS DOUBLE) END) > 0 THEN (CASE WHEN regexp_matches(replace(regexp_replace(p.puissance_nominale, '^\s+|\s+$', '', 'g'), ',', '.'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN TRY_CAST(replace(regexp_replace(p.puissance_nominale, '^\s+|\s+$', '', 'g'), ',', '.') AS DOUBLE) END) END)) AS total_kw,
  avg((CASE WHEN (CASE WHEN regexp_matches(replace(regexp_replace(p.puissance_nominale, '^\s+|\s+$', '', 'g'), ',', '.'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN TRY_CAST(replace(regexp_replace(p.puissance_nominale, '^\s+|\s+$', '', 'g'), ',', '.') AS DOUBLE) END) > 0 THEN (CASE WHEN regexp_matches(replace(regexp_replace(p.puissance_nominale, '^\s+|\s+$', '', 'g'), ',', '.'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN TRY_CAST(replace(regexp_replace(p.puissance_nominale, '^\s+|\s+$', '', 'g'), ',', '.') AS DOUBLE) END) END)) AS avg_kw, count(*) FILTER (WHERE (CASE WHEN (CASE WHEN regexp_matches(replace(regexp_replace(p.puissance_nominale, '^\s+|\s+$', '', 'g'), ',', '.'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN TRY_CAST(replace(regexp_replace(p.puissance_nominale, '^\s+|\s+$', '', 'g'), ',', '.') AS DOUBLE) END) > 0 THEN (CASE WHEN regexp_matches(replace(regexp_replace(p.puissance_nominale, '^\s+|\s+$', '', 'g'), ',', '.'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN TRY_CAST(replace(regexp_replace(p.puissance_nominale, '^\s+|\s+$', '', 'g'), ',', '.') AS DOUBLE) END) END) >= 50) AS n_fast, count(*) FILTER (WHERE (CASE WHEN (CASE WHEN regexp_matches(replace(regexp_replace(p.puissance_nominale, '^\s+|\s+$', '', 'g'), ',', '.'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN TRY_CAST(replace(regexp_replace(p.puissance_nominale, '^\s+|\s+$', '', 'g'), ',', '.') AS DOUBLE) END) > 0 THEN (CASE WHEN regexp_matches(replace(regexp_replace(p.puissance_nominale, '^\s+|\s+$', '', 'g'), ',', '.'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN TRY_CAST(replace(regexp_replace(p.puissance_nominale, '^\s+|\s+$', '', 'g'), ',', '.') AS DOUBLE) END) END) >= 50) / count((CASE WHEN (CASE WHEN regexp_matches(replace(regexp_replace(p.puissance_nominale, '^\s+|\s+$', '', 'g'), ',', '.'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN TRY_CAST(replace(regexp_replace(p.puissance_nominale, '^\s+|\s+$', '', 'g'), ',', '.') AS DOUBLE) END) > 0 THEN (CASE WHEN regexp_matches(replace(regexp_replace(p.puissance_nominale, '^\s+|\s+$', '', 'g'), ',', '.'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN TRY_CAST(replace(regexp_replace(p.puissance_nominale, '^\s+|\s+$', '', 'g'), ',', '.') AS DOUBLE) END) END)) AS fast_share
FROM (SELECT * EXCLUDE (_rn) FROM (
  SELECT *, count(*) OVER (PARTITION BY id_pdc_itinerance) AS n_versions,
    row_number() OVER (PARTITION BY id_pdc_itinerance ORDER BY TRY_CAST(last_modified AS TIMESTAMPTZ) DESC NULLS LAST, "nom_amenageur" DESC NULLS LAST, "siren_amenageur" DESC NULLS LAST, "contact_amenageur" DESC NULLS LAST, "nom_operateur" DESC NULLS LAST, "contact_operateur" DESC NULLS LAST, "telephone_operateur" DESC NULLS LAST, "nom_enseigne" DESC NULLS LAST, "id_station_itinerance" DESC NULLS LAST, "id_station_local" DESC NULLS LAST, "nom_station" DESC NULLS LAST, "implantation_station" DESC NULLS LAST, "adresse_station" DESC NULLS LAST, "code_insee_commune" DESC NULLS LAST, "coordonneesXY" DESC NULLS LAST, "nbre_pdc" DESC NULLS LAST, "id_pdc_itinerance" DESC NULLS LAST, "id_pdc_local" DESC NULLS LAST, "puissance_nominale" DESC NULLS LAST, "prise_type_ef" DESC NULLS LAST, "prise_type_2" DESC NULLS LAST, "prise_type_combo_ccs" DESC NULLS LAST, "prise_type_chademo" DESC NULLS LAST, "prise_type_autre" DESC NULLS LAST, "gratuit" DESC NULLS LAST, "paiement_acte" DESC NULLS LAST, "paiement_cb" DESC NULLS LAST, "paiement_autre" DESC NULLS LAST, "tarification" DESC NULLS LAST, "condition_acces" DESC NULLS LAST, "reservation" DESC NULLS LAST, "horaires" DESC NULLS LAST, "accessibilite_pmr" DESC NULLS LAST, "restriction_gabarit" DESC NULLS LAST, "station_deux_roues" DESC NULLS LAST, "raccordement" DESC NULLS LAST, "num_pdl" DESC NULLS LAST, "date_mise_en_service" DESC NULLS LAST, "observations" DESC NULLS LAST, "date_maj" DESC NULLS LAST, "cable_t2_attache" DESC NULLS LAST, "last_modified" DESC NULLS LAST, "datagouv_dataset_id" DESC NULLS LAST, "datagouv_resource_id" DESC NULLS LAST, "datagouv_organization_or_owner" DESC NULLS LAST, "consolidated_longitude" DESC NULLS LAST, "consolidated_latitude" DESC NULLS LAST, "consolidated_code_postal" DESC NULLS LAST, "consolidated_commune" DESC NULLS LAST, "consolidated_is_lon_lat_correct" DESC NULLS LAST, "consolidated_is_code_insee_verified" DESC NULLS LAST) AS _rn
  FROM irve_points WHERE (id_pdc_itinerance IS NOT NULL AND lower(id_pdc_itinerance) <> 'non concerné')
) WHERE _rn = 1) p JOIN communes c ON regexp_replace(p.code_insee_commune, '^\s+|\s+$', '', 'g') = c.code_insee GROUP BY 1
