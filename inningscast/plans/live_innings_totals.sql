-- Runs, wickets and balls per live innings from the latest versions.
WITH latest AS (SELECT * FROM ball_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY seq DESC) = 1)
SELECT mid, innings, CAST(sum(runs_bat + extras) AS BIGINT) AS runs,
       count(*) FILTER (WHERE is_wicket) AS wickets, count(*) AS deliveries,
       count(*) FILTER (WHERE coalesce(extra_type NOT IN ('wides', 'noballs'), true)) AS legal_balls,
       floor(count(*) FILTER (WHERE coalesce(extra_type NOT IN ('wides', 'noballs'), true)) / 6) + (count(*) FILTER (WHERE coalesce(extra_type NOT IN ('wides', 'noballs'), true)) % 6) / 10.0 AS overs
FROM latest GROUP BY mid, innings
