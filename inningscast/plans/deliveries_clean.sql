-- Regular-team rows from five overs on, identity and player columns dropped.
SELECT CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS date, bat_team, bowl_team, runs, wickets, overs, runs_last_5, wickets_last_5, total
FROM deliveries
WHERE bat_team IN ('Amber Comets', 'Bay Thunder', 'Capital Strikers', 'Delta Rangers', 'Eastern Lynx', 'Forest Owls', 'Granite Kings', 'Harbour Gulls') AND bowl_team IN ('Amber Comets', 'Bay Thunder', 'Capital Strikers', 'Delta Rangers', 'Eastern Lynx', 'Forest Owls', 'Granite Kings', 'Harbour Gulls') AND overs >= 5.0 AND NOT isnan(overs)
