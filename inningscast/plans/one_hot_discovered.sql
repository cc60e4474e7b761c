-- Levels of the team columns learned from the cleaned rows.
WITH c AS (SELECT * FROM deliveries WHERE bat_team IN ('Amber Comets', 'Bay Thunder', 'Capital Strikers', 'Delta Rangers', 'Eastern Lynx', 'Forest Owls', 'Granite Kings', 'Harbour Gulls') AND bowl_team IN ('Amber Comets', 'Bay Thunder', 'Capital Strikers', 'Delta Rangers', 'Eastern Lynx', 'Forest Owls', 'Granite Kings', 'Harbour Gulls') AND overs >= 5.0 AND NOT isnan(overs)),
l AS (
  SELECT 'bat_team' AS source_column, bat_team AS level, count(*) AS rows FROM c WHERE bat_team IS NOT NULL GROUP BY bat_team
  UNION ALL
  SELECT 'bowl_team' AS source_column, bowl_team AS level, count(*) AS rows FROM c WHERE bowl_team IS NOT NULL GROUP BY bowl_team
)
SELECT source_column, level,
       CAST(row_number() OVER (PARTITION BY source_column ORDER BY level) - 1 AS INTEGER) AS position,
       source_column || '_' || level AS column_name, rows
FROM l
