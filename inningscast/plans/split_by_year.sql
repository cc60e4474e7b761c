-- Cleaned rows with a date, tagged train (2016 and before) or test.
SELECT d AS date, bat_team, bowl_team, runs, wickets, overs, runs_last_5, wickets_last_5, total,
       CASE WHEN year(d) <= 2016 THEN 'train' ELSE 'test' END AS split
FROM (SELECT *, CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS d FROM deliveries WHERE bat_team IN ('Amber Comets', 'Bay Thunder', 'Capital Strikers', 'Delta Rangers', 'Eastern Lynx', 'Forest Owls', 'Granite Kings', 'Harbour Gulls') AND bowl_team IN ('Amber Comets', 'Bay Thunder', 'Capital Strikers', 'Delta Rangers', 'Eastern Lynx', 'Forest Owls', 'Granite Kings', 'Harbour Gulls') AND overs >= 5.0 AND NOT isnan(overs))
WHERE d IS NOT NULL
