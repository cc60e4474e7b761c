-- Matches carrying exact repeated rows.
WITH c AS (
  SELECT mid, count(*) AS copies FROM deliveries
  GROUP BY mid, date, venue, bat_team, bowl_team, batsman, bowler, runs, wickets, overs, runs_last_5, wickets_last_5, striker, non_striker, total
)
SELECT mid, CAST(sum(copies) AS BIGINT) AS rows, count(*) AS distinct_rows,
       CAST(sum(copies) AS BIGINT) - count(*) AS extra_copies
FROM c GROUP BY mid
HAVING sum(copies) > count(*)
