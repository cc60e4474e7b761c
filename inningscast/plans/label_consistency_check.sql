-- Matches whose label is missing, mixed or disagrees with the running score.
SELECT * FROM (
  SELECT mid, count(DISTINCT total) AS totals, min(total) AS total, max(runs) AS max_runs,
         CASE WHEN count(*) FILTER (WHERE total IS NULL) > 0 THEN 'null_total'
              WHEN count(DISTINCT total) > 1 THEN 'mixed_total'
              WHEN min(total) < max(runs) THEN 'total_below_runs'
              WHEN min(total) > max(runs) THEN 'total_above_runs' END AS issue
  FROM deliveries GROUP BY mid
) WHERE issue IS NOT NULL
