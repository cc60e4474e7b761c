-- Runs still to come after each whole over.
SELECT CAST(least(floor(overs), 19) AS INTEGER) AS over_no, count(*) AS rows,
       avg(runs) AS avg_runs, avg(total) AS avg_total,
       avg(CAST(total - runs AS DOUBLE)) AS avg_remaining,
       stddev_pop(CAST(total - runs AS DOUBLE)) AS sd_remaining
FROM deliveries
WHERE overs IS NOT NULL AND NOT isnan(overs) AND overs >= 0 AND runs IS NOT NULL AND total IS NOT NULL
GROUP BY 1
