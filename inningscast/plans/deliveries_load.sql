-- Archive rows whose date is null or a valid year-month-day date, date parsed.
SELECT mid, CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS date, venue, bat_team, bowl_team, batsman, bowler, runs, wickets, overs,
       runs_last_5, wickets_last_5, striker, non_striker, total
FROM deliveries
WHERE date IS NULL OR try_strptime(date, '%Y-%m-%d') IS NOT NULL
