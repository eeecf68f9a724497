SELECT CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS day, count(DISTINCT change_id) AS n_changes, count(*) AS n_rows,
  count(DISTINCT id_pdc_itinerance) AS n_points, count(DISTINCT change_id) FILTER (WHERE lower(regexp_replace(action, '^\s+|\s+$', '', 'g')) = 'delete') AS n_deletes,
  count(DISTINCT change_id) FILTER (WHERE received_at > last_modified + INTERVAL 48 HOUR) AS n_late
FROM irve_updates GROUP BY 1
