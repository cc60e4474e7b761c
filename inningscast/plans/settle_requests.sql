-- The live match of each request by day and sides, and its first-innings runs.
WITH latest AS (SELECT * FROM ball_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY seq DESC) = 1),
first_innings AS (SELECT * FROM latest WHERE innings = 1),
totals AS (SELECT mid, sum(runs_bat + extras) AS runs FROM first_innings GROUP BY mid),
matches AS (SELECT DISTINCT mid, match_date, lower(trim(bat_team)) AS bat, lower(trim(bowl_team)) AS bowl FROM first_innings),
fits AS (
    SELECT s.state_id, s.actual, count(m.mid) AS candidates, min(m.mid) AS mid
    FROM match_states s LEFT JOIN matches m
      ON TRY_CAST(s.match_date AS DATE) = m.match_date AND lower(trim(s.bat_team)) = m.bat AND lower(trim(s.bowl_team)) = m.bowl
    GROUP BY s.state_id, s.actual)
SELECT state_id, candidates, CASE WHEN candidates = 1 THEN f.mid END AS mid,
       CAST(CASE WHEN candidates = 1 THEN runs END AS BIGINT) AS final_total, actual AS typed_total,
       actual = CASE WHEN candidates = 1 THEN runs END AS agrees
FROM fits f LEFT JOIN totals t ON f.mid = t.mid
