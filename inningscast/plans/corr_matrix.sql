-- Pearson r of every ordered pair on cleaned rows, pairwise complete.
WITH c AS (SELECT * FROM deliveries WHERE bat_team IN ('Amber Comets', 'Bay Thunder', 'Capital Strikers', 'Delta Rangers', 'Eastern Lynx', 'Forest Owls', 'Granite Kings', 'Harbour Gulls') AND bowl_team IN ('Amber Comets', 'Bay Thunder', 'Capital Strikers', 'Delta Rangers', 'Eastern Lynx', 'Forest Owls', 'Granite Kings', 'Harbour Gulls') AND overs >= 5.0 AND NOT isnan(overs))
SELECT 'runs' AS col_a, 'runs' AS col_b, CASE WHEN regr_count(CAST(runs AS DOUBLE), CAST(runs AS DOUBLE)) >= 2 AND regr_sxx(CAST(runs AS DOUBLE), CAST(runs AS DOUBLE)) > 0 AND regr_syy(CAST(runs AS DOUBLE), CAST(runs AS DOUBLE)) > 0 THEN 1.0 END AS r FROM c
UNION ALL
SELECT 'runs' AS col_a, 'wickets' AS col_b, CASE WHEN regr_count(CAST(runs AS DOUBLE), CAST(wickets AS DOUBLE)) >= 2 AND regr_sxx(CAST(runs AS DOUBLE), CAST(wickets AS DOUBLE)) > 0 AND regr_syy(CAST(runs AS DOUBLE), CAST(wickets AS DOUBLE)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(CAST(runs AS DOUBLE), CAST(wickets AS DOUBLE)) / sqrt(regr_sxx(CAST(runs AS DOUBLE), CAST(wickets AS DOUBLE)) * regr_syy(CAST(runs AS DOUBLE), CAST(wickets AS DOUBLE))))) END AS r FROM c
UNION ALL
SELECT 'runs' AS col_a, 'overs' AS col_b, CASE WHEN regr_count(CAST(runs AS DOUBLE), CAST(overs AS DOUBLE)) >= 2 AND regr_sxx(CAST(runs AS DOUBLE), CAST(overs AS DOUBLE)) > 0 AND regr_syy(CAST(runs AS DOUBLE), CAST(overs AS DOUBLE)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(CAST(runs AS DOUBLE), CAST(overs AS DOUBLE)) / sqrt(regr_sxx(CAST(runs AS DOUBLE), CAST(overs AS DOUBLE)) * regr_syy(CAST(runs AS DOUBLE), CAST(overs AS DOUBLE))))) END AS r FROM c
UNION ALL
SELECT 'runs' AS col_a, 'runs_last_5' AS col_b, CASE WHEN regr_count(CAST(runs AS DOUBLE), CAST(runs_last_5 AS DOUBLE)) >= 2 AND regr_sxx(CAST(runs AS DOUBLE), CAST(runs_last_5 AS DOUBLE)) > 0 AND regr_syy(CAST(runs AS DOUBLE), CAST(runs_last_5 AS DOUBLE)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(CAST(runs AS DOUBLE), CAST(runs_last_5 AS DOUBLE)) / sqrt(regr_sxx(CAST(runs AS DOUBLE), CAST(runs_last_5 AS DOUBLE)) * regr_syy(CAST(runs AS DOUBLE), CAST(runs_last_5 AS DOUBLE))))) END AS r FROM c
UNION ALL
SELECT 'runs' AS col_a, 'wickets_last_5' AS col_b, CASE WHEN regr_count(CAST(runs AS DOUBLE), CAST(wickets_last_5 AS DOUBLE)) >= 2 AND regr_sxx(CAST(runs AS DOUBLE), CAST(wickets_last_5 AS DOUBLE)) > 0 AND regr_syy(CAST(runs AS DOUBLE), CAST(wickets_last_5 AS DOUBLE)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(CAST(runs AS DOUBLE), CAST(wickets_last_5 AS DOUBLE)) / sqrt(regr_sxx(CAST(runs AS DOUBLE), CAST(wickets_last_5 AS DOUBLE)) * regr_syy(CAST(runs AS DOUBLE), CAST(wickets_last_5 AS DOUBLE))))) END AS r FROM c
UNION ALL
SELECT 'runs' AS col_a, 'total' AS col_b, CASE WHEN regr_count(CAST(runs AS DOUBLE), CAST(total AS DOUBLE)) >= 2 AND regr_sxx(CAST(runs AS DOUBLE), CAST(total AS DOUBLE)) > 0 AND regr_syy(CAST(runs AS DOUBLE), CAST(total AS DOUBLE)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(CAST(runs AS DOUBLE), CAST(total AS DOUBLE)) / sqrt(regr_sxx(CAST(runs AS DOUBLE), CAST(total AS DOUBLE)) * regr_syy(CAST(runs AS DOUBLE), CAST(total AS DOUBLE))))) END AS r FROM c
UNION ALL
SELECT 'wickets' AS col_a, 'runs' AS col_b, CASE WHEN regr_count(CAST(wickets AS DOUBLE), CAST(runs AS DOUBLE)) >= 2 AND regr_sxx(CAST(wickets AS DOUBLE), CAST(runs AS DOUBLE)) > 0 AND regr_syy(CAST(wickets AS DOUBLE), CAST(runs AS DOUBLE)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(CAST(wickets AS DOUBLE), CAST(runs AS DOUBLE)) / sqrt(regr_sxx(CAST(wickets AS DOUBLE), CAST(runs AS DOUBLE)) * regr_syy(CAST(wickets AS DOUBLE), CAST(runs AS DOUBLE))))) END AS r FROM c
UNION ALL
SELECT 'wickets' AS col_a, 'wickets' AS col_b, CASE WHEN regr_count(CAST(wickets AS DOUBLE), CAST(wickets AS DOUBLE)) >= 2 AND regr_sxx(CAST(wickets AS DOUBLE), CAST(wickets AS DOUBLE)) > 0 AND regr_syy(CAST(wickets AS DOUBLE), CAST(wickets AS DOUBLE)) > 0 THEN 1.0 END AS r FROM c
UNION ALL
SELECT 'wickets' AS col_a, 'overs' AS col_b, CASE WHEN regr_count(CAST(wickets AS DOUBLE), CAST(overs AS DOUBLE)) >= 2 AND regr_sxx(CAST(wickets AS DOUBLE), CAST(overs AS DOUBLE)) > 0 AND regr_syy(CAST(wickets AS DOUBLE), CAST(overs AS DOUBLE)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(CAST(wickets AS DOUBLE), CAST(overs AS DOUBLE)) / sqrt(regr_sxx(CAST(wickets AS DOUBLE), CAST(overs AS DOUBLE)) * regr_syy(CAST(wickets AS DOUBLE), CAST(overs AS DOUBLE))))) END AS r FROM c
UNION ALL
SELECT 'wickets' AS col_a, 'runs_last_5' AS col_b, CASE WHEN regr_count(CAST(wickets AS DOUBLE), CAST(runs_last_5 AS DOUBLE)) >= 2 AND regr_sxx(CAST(wickets AS DOUBLE), CAST(runs_last_5 AS DOUBLE)) > 0 AND regr_syy(CAST(wickets AS DOUBLE), CAST(runs_last_5 AS DOUBLE)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(CAST(wickets AS DOUBLE), CAST(runs_last_5 AS DOUBLE)) / sqrt(regr_sxx(CAST(wickets AS DOUBLE), CAST(runs_last_5 AS DOUBLE)) * regr_syy(CAST(wickets AS DOUBLE), CAST(runs_last_5 AS DOUBLE))))) END AS r FROM c
UNION ALL
SELECT 'wickets' AS col_a, 'wickets_last_5' AS col_b, CASE WHEN regr_count(CAST(wickets AS DOUBLE), CAST(wickets_last_5 AS DOUBLE)) >= 2 AND regr_sxx(CAST(wickets AS DOUBLE), CAST(wickets_last_5 AS DOUBLE)) > 0 AND regr_syy(CAST(wickets AS DOUBLE), CAST(wickets_last_5 AS DOUBLE)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(CAST(wickets AS DOUBLE), CAST(wickets_last_5 AS DOUBLE)) / sqrt(regr_sxx(CAST(wickets AS DOUBLE), CAST(wickets_last_5 AS DOUBLE)) * regr_syy(CAST(wickets AS DOUBLE), CAST(wickets_last_5 AS DOUBLE))))) END AS r FROM c
UNION ALL
SELECT 'wickets' AS col_a, 'total' AS col_b, CASE WHEN regr_count(CAST(wickets AS DOUBLE), CAST(total AS DOUBLE)) >= 2 AND regr_sxx(CAST(wickets AS DOUBLE), CAST(total AS DOUBLE)) > 0 AND regr_syy(CAST(wickets AS DOUBLE), CAST(total AS DOUBLE)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(CAST(wickets AS DOUBLE), CAST(total AS DOUBLE)) / sqrt(regr_sxx(CAST(wickets AS DOUBLE), CAST(total AS DOUBLE)) * regr_syy(CAST(wickets AS DOUBLE), CAST(total AS DOUBLE))))) END AS r FROM c
UNION ALL
SELECT 'overs' AS col_a, 'runs' AS col_b, CASE WHEN regr_count(CAST(overs AS DOUBLE), CAST(runs AS DOUBLE)) >= 2 AND regr_sxx(CAST(overs AS DOUBLE), CAST(runs AS DOUBLE)) > 0 AND regr_syy(CAST(overs AS DOUBLE), CAST(runs AS DOUBLE)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(CAST(overs AS DOUBLE), CAST(runs AS DOUBLE)) / sqrt(regr_sxx(CAST(overs AS DOUBLE), CAST(runs AS DOUBLE)) * regr_syy(CAST(overs AS DOUBLE), CAST(runs AS DOUBLE))))) END AS r FROM c
UNION ALL
SELECT 'overs' AS col_a, 'wickets' AS col_b, CASE WHEN regr_count(CAST(overs AS DOUBLE), CAST(wickets AS DOUBLE)) >= 2 AND regr_sxx(CAST(overs AS DOUBLE), CAST(wickets AS DOUBLE)) > 0 AND regr_syy(CAST(overs AS DOUBLE), CAST(wickets AS DOUBLE)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(CAST(overs AS DOUBLE), CAST(wickets AS DOUBLE)) / sqrt(regr_sxx(CAST(overs AS DOUBLE), CAST(wickets AS DOUBLE)) * regr_syy(CAST(overs AS DOUBLE), CAST(wickets AS DOUBLE))))) END AS r FROM c
UNION ALL
SELECT 'overs' AS col_a, 'overs' AS col_b, CASE WHEN regr_count(CAST(overs AS DOUBLE), CAST(overs AS DOUBLE)) >= 2 AND regr_sxx(CAST(overs AS DOUBLE), CAST(overs AS DOUBLE)) > 0 AND regr_syy(CAST(overs AS DOUBLE), CAST(overs AS DOUBLE)) > 0 THEN 1.0 END AS r FROM c
UNION ALL
SELECT 'overs' AS col_a, 'runs_last_5' AS col_b, CASE WHEN regr_count(CAST(overs AS DOUBLE), CAST(runs_last_5 AS DOUBLE)) >= 2 AND regr_sxx(CAST(overs AS DOUBLE), CAST(runs_last_5 AS DOUBLE)) > 0 AND regr_syy(CAST(overs AS DOUBLE), CAST(runs_last_5 AS DOUBLE)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(CAST(overs AS DOUBLE), CAST(runs_last_5 AS DOUBLE)) / sqrt(regr_sxx(CAST(overs AS DOUBLE), CAST(runs_last_5 AS DOUBLE)) * regr_syy(CAST(overs AS DOUBLE), CAST(runs_last_5 AS DOUBLE))))) END AS r FROM c
UNION ALL
SELECT 'overs' AS col_a, 'wickets_last_5' AS col_b, CASE WHEN regr_count(CAST(overs AS DOUBLE), CAST(wickets_last_5 AS DOUBLE)) >= 2 AND regr_sxx(CAST(overs AS DOUBLE), CAST(wickets_last_5 AS DOUBLE)) > 0 AND regr_syy(CAST(overs AS DOUBLE), CAST(wickets_last_5 AS DOUBLE)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(CAST(overs AS DOUBLE), CAST(wickets_last_5 AS DOUBLE)) / sqrt(regr_sxx(CAST(overs AS DOUBLE), CAST(wickets_last_5 AS DOUBLE)) * regr_syy(CAST(overs AS DOUBLE), CAST(wickets_last_5 AS DOUBLE))))) END AS r FROM c
UNION ALL
SELECT 'overs' AS col_a, 'total' AS col_b, CASE WHEN regr_count(CAST(overs AS DOUBLE), CAST(total AS DOUBLE)) >= 2 AND regr_sxx(CAST(overs AS DOUBLE), CAST(total AS DOUBLE)) > 0 AND regr_syy(CAST(overs AS DOUBLE), CAST(total AS DOUBLE)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(CAST(overs AS DOUBLE), CAST(total AS DOUBLE)) / sqrt(regr_sxx(CAST(overs AS DOUBLE), CAST(total AS DOUBLE)) * regr_syy(CAST(overs AS DOUBLE), CAST(total AS DOUBLE))))) END AS r FROM c
UNION ALL
SELECT 'runs_last_5' AS col_a, 'runs' AS col_b, CASE WHEN regr_count(CAST(runs_last_5 AS DOUBLE), CAST(runs AS DOUBLE)) >= 2 AND regr_sxx(CAST(runs_last_5 AS DOUBLE), CAST(runs AS DOUBLE)) > 0 AND regr_syy(CAST(runs_last_5 AS DOUBLE), CAST(runs AS DOUBLE)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(CAST(runs_last_5 AS DOUBLE), CAST(runs AS DOUBLE)) / sqrt(regr_sxx(CAST(runs_last_5 AS DOUBLE), CAST(runs AS DOUBLE)) * regr_syy(CAST(runs_last_5 AS DOUBLE), CAST(runs AS DOUBLE))))) END AS r FROM c
UNION ALL
SELECT 'runs_last_5' AS col_a, 'wickets' AS col_b, CASE WHEN regr_count(CAST(runs_last_5 AS DOUBLE), CAST(wickets AS DOUBLE)) >= 2 AND regr_sxx(CAST(runs_last_5 AS DOUBLE), CAST(wickets AS DOUBLE)) > 0 AND regr_syy(CAST(runs_last_5 AS DOUBLE), CAST(wickets AS DOUBLE)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(CAST(runs_last_5 AS DOUBLE), CAST(wickets AS DOUBLE)) / sqrt(regr_sxx(CAST(runs_last_5 AS DOUBLE), CAST(wickets AS DOUBLE)) * regr_syy(CAST(runs_last_5 AS DOUBLE), CAST(wickets AS DOUBLE))))) END AS r FROM c
UNION ALL
SELECT 'runs_last_5' AS col_a, 'overs' AS col_b, CASE WHEN regr_count(CAST(runs_last_5 AS DOUBLE), CAST(overs AS DOUBLE)) >= 2 AND regr_sxx(CAST(runs_last_5 AS DOUBLE), CAST(overs AS DOUBLE)) > 0 AND regr_syy(CAST(runs_last_5 AS DOUBLE), CAST(overs AS DOUBLE)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(CAST(runs_last_5 AS DOUBLE), CAST(overs AS DOUBLE)) / sqrt(regr_sxx(CAST(runs_last_5 AS DOUBLE), CAST(overs AS DOUBLE)) * regr_syy(CAST(runs_last_5 AS DOUBLE), CAST(overs AS DOUBLE))))) END AS r FROM c
UNION ALL
SELECT 'runs_last_5' AS col_a, 'runs_last_5' AS col_b, CASE WHEN regr_count(CAST(runs_last_5 AS DOUBLE), CAST(runs_last_5 AS DOUBLE)) >= 2 AND regr_sxx(CAST(runs_last_5 AS DOUBLE), CAST(runs_last_5 AS DOUBLE)) > 0 AND regr_syy(CAST(runs_last_5 AS DOUBLE), CAST(runs_last_5 AS DOUBLE)) > 0 THEN 1.0 END AS r FROM c
UNION ALL
SELECT 'runs_last_5' AS col_a, 'wickets_last_5' AS col_b, CASE WHEN regr_count(CAST(runs_last_5 AS DOUBLE), CAST(wickets_last_5 AS DOUBLE)) >= 2 AND regr_sxx(CAST(runs_last_5 AS DOUBLE), CAST(wickets_last_5 AS DOUBLE)) > 0 AND regr_syy(CAST(runs_last_5 AS DOUBLE), CAST(wickets_last_5 AS DOUBLE)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(CAST(runs_last_5 AS DOUBLE), CAST(wickets_last_5 AS DOUBLE)) / sqrt(regr_sxx(CAST(runs_last_5 AS DOUBLE), CAST(wickets_last_5 AS DOUBLE)) * regr_syy(CAST(runs_last_5 AS DOUBLE), CAST(wickets_last_5 AS DOUBLE))))) END AS r FROM c
UNION ALL
SELECT 'runs_last_5' AS col_a, 'total' AS col_b, CASE WHEN regr_count(CAST(runs_last_5 AS DOUBLE), CAST(total AS DOUBLE)) >= 2 AND regr_sxx(CAST(runs_last_5 AS DOUBLE), CAST(total AS DOUBLE)) > 0 AND regr_syy(CAST(runs_last_5 AS DOUBLE), CAST(total AS DOUBLE)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(CAST(runs_last_5 AS DOUBLE), CAST(total AS DOUBLE)) / sqrt(regr_sxx(CAST(runs_last_5 AS DOUBLE), CAST(total AS DOUBLE)) * regr_syy(CAST(runs_last_5 AS DOUBLE), CAST(total AS DOUBLE))))) END AS r FROM c
UNION ALL
SELECT 'wickets_last_5' AS col_a, 'runs' AS col_b, CASE WHEN regr_count(CAST(wickets_last_5 AS DOUBLE), CAST(runs AS DOUBLE)) >= 2 AND regr_sxx(CAST(wickets_last_5 AS DOUBLE), CAST(runs AS DOUBLE)) > 0 AND regr_syy(CAST(wickets_last_5 AS DOUBLE), CAST(runs AS DOUBLE)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(CAST(wickets_last_5 AS DOUBLE), CAST(runs AS DOUBLE)) / sqrt(regr_sxx(CAST(wickets_last_5 AS DOUBLE), CAST(runs AS DOUBLE)) * regr_syy(CAST(wickets_last_5 AS DOUBLE), CAST(runs AS DOUBLE))))) END AS r FROM c
UNION ALL
SELECT 'wickets_last_5' AS col_a, 'wickets' AS col_b, CASE WHEN regr_count(CAST(wickets_last_5 AS DOUBLE), CAST(wickets AS DOUBLE)) >= 2 AND regr_sxx(CAST(wickets_last_5 AS DOUBLE), CAST(wickets AS DOUBLE)) > 0 AND regr_syy(CAST(wickets_last_5 AS DOUBLE), CAST(wickets AS DOUBLE)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(CAST(wickets_last_5 AS DOUBLE), CAST(wickets AS DOUBLE)) / sqrt(regr_sxx(CAST(wickets_last_5 AS DOUBLE), CAST(wickets AS DOUBLE)) * regr_syy(CAST(wickets_last_5 AS DOUBLE), CAST(wickets AS DOUBLE))))) END AS r FROM c
UNION ALL
SELECT 'wickets_last_5' AS col_a, 'overs' AS col_b, CASE WHEN regr_count(CAST(wickets_last_5 AS DOUBLE), CAST(overs AS DOUBLE)) >= 2 AND regr_sxx(CAST(wickets_last_5 AS DOUBLE), CAST(overs AS DOUBLE)) > 0 AND regr_syy(CAST(wickets_last_5 AS DOUBLE), CAST(overs AS DOUBLE)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(CAST(wickets_last_5 AS DOUBLE), CAST(overs AS DOUBLE)) / sqrt(regr_sxx(CAST(wickets_last_5 AS DOUBLE), CAST(overs AS DOUBLE)) * regr_syy(CAST(wickets_last_5 AS DOUBLE), CAST(overs AS DOUBLE))))) END AS r FROM c
UNION ALL
SELECT 'wickets_last_5' AS col_a, 'runs_last_5' AS col_b, CASE WHEN regr_count(CAST(wickets_last_5 AS DOUBLE), CAST(runs_last_5 AS DOUBLE)) >= 2 AND regr_sxx(CAST(wickets_last_5 AS DOUBLE), CAST(runs_last_5 AS DOUBLE)) > 0 AND regr_syy(CAST(wickets_last_5 AS DOUBLE), CAST(runs_last_5 AS DOUBLE)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(CAST(wickets_last_5 AS DOUBLE), CAST(runs_last_5 AS DOUBLE)) / sqrt(regr_sxx(CAST(wickets_last_5 AS DOUBLE), CAST(runs_last_5 AS DOUBLE)) * regr_syy(CAST(wickets_last_5 AS DOUBLE), CAST(runs_last_5 AS DOUBLE))))) END AS r FROM c
UNION ALL
SELECT 'wickets_last_5' AS col_a, 'wickets_last_5' AS col_b, CASE WHEN regr_count(CAST(wickets_last_5 AS DOUBLE), CAST(wickets_last_5 AS DOUBLE)) >= 2 AND regr_sxx(CAST(wickets_last_5 AS DOUBLE), CAST(wickets_last_5 AS DOUBLE)) > 0 AND regr_syy(CAST(wickets_last_5 AS DOUBLE), CAST(wickets_last_5 AS DOUBLE)) > 0 THEN 1.0 END AS r FROM c
UNION ALL
SELECT 'wickets_last_5' AS col_a, 'total' AS col_b, CASE WHEN regr_count(CAST(wickets_last_5 AS DOUBLE), CAST(total AS DOUBLE)) >= 2 AND regr_sxx(CAST(wickets_last_5 AS DOUBLE), CAST(total AS DOUBLE)) > 0 AND regr_syy(CAST(wickets_last_5 AS DOUBLE), CAST(total AS DOUBLE)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(CAST(wickets_last_5 AS DOUBLE), CAST(total AS DOUBLE)) / sqrt(regr_sxx(CAST(wickets_last_5 AS DOUBLE), CAST(total AS DOUBLE)) * regr_syy(CAST(wickets_last_5 AS DOUBLE), CAST(total AS DOUBLE))))) END AS r FROM c
UNION ALL
SELECT 'total' AS col_a, 'runs' AS col_b, CASE WHEN regr_count(CAST(total AS DOUBLE), CAST(runs AS DOUBLE)) >= 2 AND regr_sxx(CAST(total AS DOUBLE), CAST(runs AS DOUBLE)) > 0 AND regr_syy(CAST(total AS DOUBLE), CAST(runs AS DOUBLE)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(CAST(total AS DOUBLE), CAST(runs AS DOUBLE)) / sqrt(regr_sxx(CAST(total AS DOUBLE), CAST(runs AS DOUBLE)) * regr_syy(CAST(total AS DOUBLE), CAST(runs AS DOUBLE))))) END AS r FROM c
UNION ALL
SELECT 'total' AS col_a, 'wickets' AS col_b, CASE WHEN regr_count(CAST(total AS DOUBLE), CAST(wickets AS DOUBLE)) >= 2 AND regr_sxx(CAST(total AS DOUBLE), CAST(wickets AS DOUBLE)) > 0 AND regr_syy(CAST(total AS DOUBLE), CAST(wickets AS DOUBLE)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(CAST(total AS DOUBLE), CAST(wickets AS DOUBLE)) / sqrt(regr_sxx(CAST(total AS DOUBLE), CAST(wickets AS DOUBLE)) * regr_syy(CAST(total AS DOUBLE), CAST(wickets AS DOUBLE))))) END AS r FROM c
UNION ALL
SELECT 'total' AS col_a, 'overs' AS col_b, CASE WHEN regr_count(CAST(total AS DOUBLE), CAST(overs AS DOUBLE)) >= 2 AND regr_sxx(CAST(total AS DOUBLE), CAST(overs AS DOUBLE)) > 0 AND regr_syy(CAST(total AS DOUBLE), CAST(overs AS DOUBLE)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(CAST(total AS DOUBLE), CAST(overs AS DOUBLE)) / sqrt(regr_sxx(CAST(total AS DOUBLE), CAST(overs AS DOUBLE)) * regr_syy(CAST(total AS DOUBLE), CAST(overs AS DOUBLE))))) END AS r FROM c
UNION ALL
SELECT 'total' AS col_a, 'runs_last_5' AS col_b, CASE WHEN regr_count(CAST(total AS DOUBLE), CAST(runs_last_5 AS DOUBLE)) >= 2 AND regr_sxx(CAST(total AS DOUBLE), CAST(runs_last_5 AS DOUBLE)) > 0 AND regr_syy(CAST(total AS DOUBLE), CAST(runs_last_5 AS DOUBLE)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(CAST(total AS DOUBLE), CAST(runs_last_5 AS DOUBLE)) / sqrt(regr_sxx(CAST(total AS DOUBLE), CAST(runs_last_5 AS DOUBLE)) * regr_syy(CAST(total AS DOUBLE), CAST(runs_last_5 AS DOUBLE))))) END AS r FROM c
UNION ALL
SELECT 'total' AS col_a, 'wickets_last_5' AS col_b, CASE WHEN regr_count(CAST(total AS DOUBLE), CAST(wickets_last_5 AS DOUBLE)) >= 2 AND regr_sxx(CAST(total AS DOUBLE), CAST(wickets_last_5 AS DOUBLE)) > 0 AND regr_syy(CAST(total AS DOUBLE), CAST(wickets_last_5 AS DOUBLE)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(CAST(total AS DOUBLE), CAST(wickets_last_5 AS DOUBLE)) / sqrt(regr_sxx(CAST(total AS DOUBLE), CAST(wickets_last_5 AS DOUBLE)) * regr_syy(CAST(total AS DOUBLE), CAST(wickets_last_5 AS DOUBLE))))) END AS r FROM c
UNION ALL
SELECT 'total' AS col_a, 'total' AS col_b, CASE WHEN regr_count(CAST(total AS DOUBLE), CAST(total AS DOUBLE)) >= 2 AND regr_sxx(CAST(total AS DOUBLE), CAST(total AS DOUBLE)) > 0 AND regr_syy(CAST(total AS DOUBLE), CAST(total AS DOUBLE)) > 0 THEN 1.0 END AS r FROM c
