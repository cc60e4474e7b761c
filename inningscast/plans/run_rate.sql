-- Runs per six legal balls after each archived delivery.
SELECT mid, overs, runs, balls,
       CASE WHEN balls > 0 AND runs IS NOT NULL THEN 6.0 * runs / balls END AS run_rate
FROM (SELECT mid, overs, runs, CASE WHEN overs IS NULL OR isnan(overs) THEN NULL ELSE CAST(6 * floor(overs) + round(10 * (overs - floor(overs))) AS INTEGER) END AS balls FROM deliveries)
