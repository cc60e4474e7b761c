-- Totals per over of every live innings from the latest versions.
WITH latest AS (SELECT * FROM ball_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY seq DESC) = 1)
SELECT mid, innings, over_no, CAST(sum(runs_bat + extras) AS BIGINT) AS runs,
       CAST(sum(extras) AS BIGINT) AS extras, count(*) FILTER (WHERE is_wicket) AS wickets,
       count(*) FILTER (WHERE coalesce(extra_type NOT IN ('wides', 'noballs'), true)) AS legal_balls, count(*) AS deliveries
FROM latest GROUP BY mid, innings, over_no
