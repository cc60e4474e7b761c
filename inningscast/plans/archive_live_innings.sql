-- Live first innings in the archive's per-delivery layout.
WITH latest AS (SELECT * FROM ball_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY seq DESC) = 1),
s AS (
  SELECT mid, event_id, match_date, venue, bat_team, bowl_team, batsman, bowler,
         over_no + ball_no / 10.0 AS overs,
         CAST(sum(runs_bat + extras) OVER w_all AS INTEGER) AS runs,
         CAST(sum(CASE WHEN is_wicket THEN 1 ELSE 0 END) OVER w_all AS INTEGER) AS wickets,
         CAST(sum(runs_bat + extras) OVER w_30 AS INTEGER) AS runs_last_5,
         CAST(sum(CASE WHEN is_wicket THEN 1 ELSE 0 END) OVER w_30 AS INTEGER) AS wickets_last_5,
         CAST(sum(runs_bat + extras) OVER (PARTITION BY mid) AS INTEGER) AS total
  FROM latest WHERE innings = 1
  WINDOW w_all AS (PARTITION BY mid ORDER BY event_time, event_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         w_30 AS (PARTITION BY mid ORDER BY event_time, event_id ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
)
SELECT mid, strftime(match_date, '%Y-%m-%d') AS date, venue, bat_team, bowl_team, batsman, bowler, runs, wickets,
       overs, runs_last_5, wickets_last_5, CAST(NULL AS INTEGER) AS striker, CAST(NULL AS INTEGER) AS non_striker, total
FROM s
