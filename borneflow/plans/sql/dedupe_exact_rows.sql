SELECT *, count(*) AS n_copies FROM irve_points GROUP BY ALL
