-- Average runs and wickets per over number across live first innings.
WITH latest AS (SELECT * FROM ball_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY seq DESC) = 1)
SELECT over_no, count(DISTINCT mid) AS innings_count, CAST(sum(runs_bat + extras) AS BIGINT) AS runs,
       count(*) FILTER (WHERE is_wicket) AS wickets,
       sum(runs_bat + extras) / count(DISTINCT mid) AS avg_runs,
       count(*) FILTER (WHERE is_wicket) / count(DISTINCT mid) AS avg_wickets
FROM latest WHERE innings = 1 GROUP BY over_no
