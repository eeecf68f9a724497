SELECT n.id_pdc_itinerance, n.n_national, p.n_paris, n.n_national_kept FROM
  (SELECT id_pdc_itinerance, count(*) AS n_national, count(*) FILTER (WHERE code_insee_commune IS DISTINCT FROM '75056') AS n_national_kept FROM irve_points WHERE id_pdc_itinerance IS NOT NULL GROUP BY 1) n
  JOIN (SELECT id_pdc_itinerance, count(*) AS n_paris FROM paris_points WHERE id_pdc_itinerance IS NOT NULL GROUP BY 1) p ON n.id_pdc_itinerance = p.id_pdc_itinerance
