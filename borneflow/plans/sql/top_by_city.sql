SELECT consolidated_commune, count(*) AS "count" FROM irve_points GROUP BY 1 ORDER BY 2 DESC, 1 ASC NULLS LAST
