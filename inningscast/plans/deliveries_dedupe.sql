-- Each distinct archive row once.
SELECT DISTINCT mid, date, venue, bat_team, bowl_team, batsman, bowler, runs, wickets, overs, runs_last_5, wickets_last_5, striker, non_striker, total
FROM deliveries
