-- Each wicket with the score and overs at which it fell.
WITH latest AS (SELECT * FROM ball_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY seq DESC) = 1),
r AS (
  SELECT mid, innings, batsman, is_wicket, over_no + ball_no / 10.0 AS overs,
         CAST(sum(runs_bat + extras) OVER w AS BIGINT) AS runs,
         CAST(sum(CASE WHEN is_wicket THEN 1 ELSE 0 END) OVER w AS INTEGER) AS wicket_number
  FROM latest
  WINDOW w AS (PARTITION BY mid, innings ORDER BY event_time, event_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT mid, innings, wicket_number, runs, overs, batsman FROM r WHERE is_wicket
