SELECT consolidated_commune, count(*) AS "count" FROM irve_points GROUP BY 1
