-- One row per match: modal attributes (ties to the smallest) and maxima.
WITH m_date AS (
  SELECT mid, first(v ORDER BY c DESC, v ASC) AS date FROM (
    SELECT mid, date AS v, count(*) AS c FROM deliveries WHERE date IS NOT NULL GROUP BY mid, date
  ) GROUP BY mid
),
m_venue AS (
  SELECT mid, first(v ORDER BY c DESC, v ASC) AS venue FROM (
    SELECT mid, venue AS v, count(*) AS c FROM deliveries WHERE venue IS NOT NULL GROUP BY mid, venue
  ) GROUP BY mid
),
m_bat AS (
  SELECT mid, first(v ORDER BY c DESC, v ASC) AS bat_team FROM (
    SELECT mid, bat_team AS v, count(*) AS c FROM deliveries WHERE bat_team IS NOT NULL GROUP BY mid, bat_team
  ) GROUP BY mid
),
m_bowl AS (
  SELECT mid, first(v ORDER BY c DESC, v ASC) AS bowl_team FROM (
    SELECT mid, bowl_team AS v, count(*) AS c FROM deliveries WHERE bowl_team IS NOT NULL GROUP BY mid, bowl_team
  ) GROUP BY mid
),
m_total AS (
  SELECT mid, first(v ORDER BY c DESC, v ASC) AS total FROM (
    SELECT mid, total AS v, count(*) AS c FROM deliveries WHERE total IS NOT NULL GROUP BY mid, total
  ) GROUP BY mid
),
m AS (
  SELECT mid, count(*) AS rows, max(runs) AS max_runs, max(wickets) AS max_wickets,
         max(overs) FILTER (WHERE NOT isnan(overs)) AS max_overs
  FROM deliveries GROUP BY mid
),
matches AS (
  SELECT m.mid, CAST(try_strptime(m_date.date, '%Y-%m-%d') AS DATE) AS date, m_venue.venue,
         m_bat.bat_team, m_bowl.bowl_team, m_total.total, m.rows, m.max_runs, m.max_wickets, m.max_overs
  FROM m
  LEFT JOIN m_date USING (mid) LEFT JOIN m_venue USING (mid) LEFT JOIN m_bat USING (mid)
  LEFT JOIN m_bowl USING (mid) LEFT JOIN m_total USING (mid)
)
SELECT * FROM matches
