-- Team names with the seasons they appear in.
WITH d AS (SELECT bat_team, bowl_team, year(CAST(try_strptime(date, '%Y-%m-%d') AS DATE)) AS y FROM deliveries),
r AS (
  SELECT bat_team AS team, y FROM d WHERE y IS NOT NULL AND bat_team IS NOT NULL
  UNION ALL
  SELECT bowl_team AS team, y FROM d WHERE y IS NOT NULL AND bowl_team IS NOT NULL
),
n AS (SELECT count(DISTINCT y) AS all_seasons FROM r)
SELECT team, CAST(count(DISTINCT y) AS INTEGER) AS seasons, CAST(min(y) AS INTEGER) AS first_season,
       CAST(max(y) AS INTEGER) AS last_season, count(DISTINCT y) = (SELECT all_seasons FROM n) AS every_season
FROM r GROUP BY team
