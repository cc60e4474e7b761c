-- Nulls and NaN per archive column.
SELECT column_name, rows, nulls, nans, nulls + nans AS missing FROM (
  SELECT 'mid' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "mid" IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans FROM deliveries
  UNION ALL SELECT 'date' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "date" IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans FROM deliveries
  UNION ALL SELECT 'venue' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "venue" IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans FROM deliveries
  UNION ALL SELECT 'bat_team' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "bat_team" IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans FROM deliveries
  UNION ALL SELECT 'bowl_team' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "bowl_team" IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans FROM deliveries
  UNION ALL SELECT 'batsman' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "batsman" IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans FROM deliveries
  UNION ALL SELECT 'bowler' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "bowler" IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans FROM deliveries
  UNION ALL SELECT 'runs' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "runs" IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans FROM deliveries
  UNION ALL SELECT 'wickets' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "wickets" IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans FROM deliveries
  UNION ALL SELECT 'overs' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "overs" IS NULL) AS nulls, count(*) FILTER (WHERE isnan(overs)) AS nans FROM deliveries
  UNION ALL SELECT 'runs_last_5' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "runs_last_5" IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans FROM deliveries
  UNION ALL SELECT 'wickets_last_5' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "wickets_last_5" IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans FROM deliveries
  UNION ALL SELECT 'striker' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "striker" IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans FROM deliveries
  UNION ALL SELECT 'non_striker' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "non_striker" IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans FROM deliveries
  UNION ALL SELECT 'total' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "total" IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans FROM deliveries
)
