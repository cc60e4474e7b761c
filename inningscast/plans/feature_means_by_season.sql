-- Mean of each input and the label per season on cleaned rows.
SELECT CAST(year(d) AS INTEGER) AS season, count(*) AS rows, avg(runs) AS avg_runs, avg(wickets) AS avg_wickets,
       avg(overs) AS avg_overs, avg(runs_last_5) AS avg_runs_last_5,
       avg(wickets_last_5) AS avg_wickets_last_5, avg(total) AS avg_total
FROM (SELECT *, CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS d FROM deliveries WHERE bat_team IN ('Amber Comets', 'Bay Thunder', 'Capital Strikers', 'Delta Rangers', 'Eastern Lynx', 'Forest Owls', 'Granite Kings', 'Harbour Gulls') AND bowl_team IN ('Amber Comets', 'Bay Thunder', 'Capital Strikers', 'Delta Rangers', 'Eastern Lynx', 'Forest Owls', 'Granite Kings', 'Harbour Gulls') AND overs >= 5.0 AND NOT isnan(overs))
WHERE d IS NOT NULL
GROUP BY year(d)
