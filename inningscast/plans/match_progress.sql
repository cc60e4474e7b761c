-- Share of a twenty-over innings bowled after each archived delivery.
SELECT mid, overs, balls, balls / 120.0 AS progress
FROM (SELECT mid, overs, CASE WHEN overs IS NULL OR isnan(overs) THEN NULL ELSE CAST(6 * floor(overs) + round(10 * (overs - floor(overs))) AS INTEGER) END AS balls FROM deliveries)
