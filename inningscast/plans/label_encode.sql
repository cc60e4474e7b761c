-- Alphabetical codes for every distinct team, venue and player name.
WITH l AS (
  SELECT 'bat_team' AS column_name, bat_team AS value, count(*) AS rows FROM deliveries WHERE bat_team IS NOT NULL GROUP BY bat_team
  UNION ALL
  SELECT 'bowl_team' AS column_name, bowl_team AS value, count(*) AS rows FROM deliveries WHERE bowl_team IS NOT NULL GROUP BY bowl_team
  UNION ALL
  SELECT 'venue' AS column_name, venue AS value, count(*) AS rows FROM deliveries WHERE venue IS NOT NULL GROUP BY venue
  UNION ALL
  SELECT 'batsman' AS column_name, batsman AS value, count(*) AS rows FROM deliveries WHERE batsman IS NOT NULL GROUP BY batsman
  UNION ALL
  SELECT 'bowler' AS column_name, bowler AS value, count(*) AS rows FROM deliveries WHERE bowler IS NOT NULL GROUP BY bowler
)
SELECT column_name, value, CAST(row_number() OVER (PARTITION BY column_name ORDER BY value) - 1 AS INTEGER) AS code, rows
FROM l
