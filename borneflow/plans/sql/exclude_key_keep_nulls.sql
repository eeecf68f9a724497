SELECT * FROM irve_points WHERE code_insee_commune IS DISTINCT FROM '75056'
