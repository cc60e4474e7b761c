-- Rows and columns after each cleaning step and in each split.
WITH f AS (
  SELECT bat_team IN ('Amber Comets', 'Bay Thunder', 'Capital Strikers', 'Delta Rangers', 'Eastern Lynx', 'Forest Owls', 'Granite Kings', 'Harbour Gulls') AND bowl_team IN ('Amber Comets', 'Bay Thunder', 'Capital Strikers', 'Delta Rangers', 'Eastern Lynx', 'Forest Owls', 'Granite Kings', 'Harbour Gulls') AS regular,
         coalesce(overs >= 5.0 AND NOT isnan(overs), false) AS progressed,
         year(CAST(try_strptime(date, '%Y-%m-%d') AS DATE)) AS y
  FROM deliveries
)
SELECT 1 AS step, 'raw' AS stage, count(*) AS rows, 15 AS columns FROM f
UNION ALL SELECT 2, 'dropped_columns', count(*), 9 FROM f
UNION ALL SELECT 3, 'regular_teams', count(*) FILTER (WHERE regular), 9 FROM f
UNION ALL SELECT 4, 'min_overs', count(*) FILTER (WHERE regular AND progressed), 9 FROM f
UNION ALL SELECT 5, 'train', count(*) FILTER (WHERE regular AND progressed AND y <= 2016), 21 FROM f
UNION ALL SELECT 6, 'test', count(*) FILTER (WHERE regular AND progressed AND y >= 2017), 21 FROM f
