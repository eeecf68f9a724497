SELECT * FROM irve_points WHERE regexp_matches(date_mise_en_service, '^000[0-9]')
