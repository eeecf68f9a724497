SELECT c.code_insee, count((CASE WHEN (CASE WHEN regexp_matches(replace(regexp_replace(p.puissance_nominale, '^\s+|\s+$', '', 'g'), ',', '.'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN TRY_CAST(replace(regexp_replace(p.puissance_nominale, '^\s+|\s+$', '', 'g'), ',', '.') AS DOUBLE) END) > 0 THEN (CASE WHEN regexp_matches(replace(regexp_replace(p.puissance_nominale, '^\s+|\s+$', '', 'g'), ',', '.'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN TRY_CAST(replace(regexp_replace(p.puissance_nominale, '^\s+|\s+$', '', 'g'), ',', '.') AS DOUBLE) END) END)) AS n_with_power, min((CASE WHEN (CASE WHEN regexp_matches(replace(regexp_replace(p.puissance_nominale, '^\s+|\s+$', '', 'g'), ',', '.'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN TRY_CAST(replace(regexp_replace(p.puissance_nominale, '^\s+|\s+$', '', 'g'), ',', '.') AS DOUBLE) END) > 0 THEN (CASE WHEN regexp_matches(replace(regexp_replace(p.puissance_nominale, '^\s+|\s+$', '', 'g'), ',', '.'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN TRY_CAST(replace(regexp_replace(p.puissance_nominale, '^\s+|\s+$', '', 'g'), ',', '.') AS DOUBLE) END) END)) AS min_kw, max((CASE WHEN (CASE WHEN regexp_matches(replace(regexp_replace(p.puissance_nominale, '^\s+|\s+$', '', 'g'), ',', '.'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN TRY_CAST(replace(regexp_replace(p.puissance_nominale, '^\s+|\s+$', '', 'g'), ',', '.') AS DOUBLE) END) > 0 THEN (CASE WHEN regexp_matches(replace(regexp_replace(p.puissance_nominale, '^\s+|\s+$', '', 'g'), ',', '.'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN TRY_CAST(replace(regexp_replace(p.puissance_nominale, '^\s+|\s+$', '', 'g'), ',', '.') AS DOUBLE) END) END)) AS max_kw, avg((CASE WHEN (CASE WHEN regexp_matches(replace(regexp_replace(p.puissance_nominale, '^\s+|\s+$', '', 'g'), ',', '.'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN TRY_CAST(replace(regexp_replace(p.puissance_nominale, '^\s+|\s+$', '', 'g'), ',', '.') AS DOUBLE) END) > 0 THEN (CASE WHEN regexp_matches(replace(regexp_replace(p.puissance_nominale, '^\s+|\s+$', '', 'g'), ',', '.'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN TRY_CAST(replace(regexp_replace(p.puissance_nominale, '^\s+|\s+$', '', 'g'), ',', '.') AS DOUBLE) END) END)) AS avg_kw, sum((CASE WHEN (CASE WHEN regexp_matches(replace(regexp_replace(p.puissance_nominale, '^\s+|\s+$', '', 'g'), ',', '.'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN TRY_CAST(replace(regexp_replace(p.puissance_nominale, '^\s+|\s+$', '', 'g'), ',', '.') AS DOUBLE) END) > 0 THEN (CASE WHEN regexp_matches(replace(regexp_replace(p.puissance_nominale, '^\s+|\s+$', '', 'g'), ',', '.'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN TRY_CAST(replace(regexp_replace(p.puissance_nominale, '^\s+|\s+$', '', 'g'), ',', '.') AS DOUBLE) END) END)) AS sum_kw FROM irve_points p JOIN communes c ON regexp_replace(p.code_insee_commune, '^\s+|\s+$', '', 'g') = c.code_insee GROUP BY 1
