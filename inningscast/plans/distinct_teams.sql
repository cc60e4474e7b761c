-- Distinct batting-team names, raw and after cleaning.
SELECT 'raw' AS stage, bat_team AS team, count(*) AS rows FROM deliveries GROUP BY bat_team
UNION ALL
SELECT 'clean' AS stage, bat_team AS team, count(*) AS rows FROM deliveries WHERE bat_team IN ('Amber Comets', 'Bay Thunder', 'Capital Strikers', 'Delta Rangers', 'Eastern Lynx', 'Forest Owls', 'Granite Kings', 'Harbour Gulls') AND bowl_team IN ('Amber Comets', 'Bay Thunder', 'Capital Strikers', 'Delta Rangers', 'Eastern Lynx', 'Forest Owls', 'Granite Kings', 'Harbour Gulls') AND overs >= 5.0 AND NOT isnan(overs) GROUP BY bat_team
