WITH classes(power_class) AS (VALUES ('up_to_7_4'), ('up_to_22'), ('up_to_50'), ('up_to_150'), ('from_150'), ('unknown')),
r AS (SELECT CASE WHEN p IS NULL THEN 'unknown' WHEN p <= 7.4 THEN 'up_to_7_4' WHEN p <= 22 THEN 'up_to_22' WHEN p < 50 THEN 'up_to_50' WHEN p < 150 THEN 'up_to_150' ELSE 'from_150' END AS power_class
  FROM (SELECT (CASE WHEN (CASE WHEN regexp_matches(replace(regexp_replace(puissance_nominale, '^\s+|\s+$', '', 'g'), ',', '.'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN TRY_CAST(replace(regexp_replace(puissance_nominale, '^\s+|\s+$', '', 'g'), ',', '.') AS DOUBLE) END) > 0 THEN (CASE WHEN regexp_matches(replace(regexp_replace(puissance_nominale, '^\s+|\s+$', '', 'g'), ',', '.'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN TRY_CAST(replace(regexp_replace(puissance_nominale, '^\s+|\s+$', '', 'g'), ',', '.') AS DOUBLE) END) END) AS p FROM irve_points))
SELECT classes.power_class, count(r.power_class) AS n_rows FROM classes LEFT JOIN r ON r.power_class = classes.power_class GROUP BY 1
