-- The first five archive rows under a total order.
SELECT CAST(row_number() OVER (ORDER BY mid ASC NULLS FIRST, overs ASC NULLS FIRST, runs ASC NULLS FIRST, date ASC NULLS FIRST, venue ASC NULLS FIRST, bat_team ASC NULLS FIRST, bowl_team ASC NULLS FIRST, batsman ASC NULLS FIRST, bowler ASC NULLS FIRST, wickets ASC NULLS FIRST, runs_last_5 ASC NULLS FIRST, wickets_last_5 ASC NULLS FIRST, striker ASC NULLS FIRST, non_striker ASC NULLS FIRST, total ASC NULLS FIRST) AS INTEGER) AS rank, *
FROM (SELECT mid, date, venue, bat_team, bowl_team, batsman, bowler, runs, wickets, overs, runs_last_5, wickets_last_5, striker, non_striker, total FROM deliveries ORDER BY mid ASC NULLS FIRST, overs ASC NULLS FIRST, runs ASC NULLS FIRST, date ASC NULLS FIRST, venue ASC NULLS FIRST, bat_team ASC NULLS FIRST, bowl_team ASC NULLS FIRST, batsman ASC NULLS FIRST, bowler ASC NULLS FIRST, wickets ASC NULLS FIRST, runs_last_5 ASC NULLS FIRST, wickets_last_5 ASC NULLS FIRST, striker ASC NULLS FIRST, non_striker ASC NULLS FIRST, total ASC NULLS FIRST LIMIT 5)
