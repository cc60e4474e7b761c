-- The model's rows from the raw archive: no copies, names, dates and totals repaired.
WITH regular AS (SELECT unnest(['Amber Comets', 'Bay Thunder', 'Capital Strikers', 'Delta Rangers', 'Eastern Lynx', 'Forest Owls', 'Granite Kings', 'Harbour Gulls']) AS team),
copies_out AS (SELECT DISTINCT * FROM deliveries),
repaired AS (
    SELECT d.* REPLACE (coalesce(a.team, d.bat_team) AS bat_team, coalesce(b.team, d.bowl_team) AS bowl_team, TRY_CAST(d.date AS DATE) AS date)
    FROM copies_out d LEFT JOIN regular a ON lower(trim(d.bat_team)) = lower(a.team) LEFT JOIN regular b ON lower(trim(d.bowl_team)) = lower(b.team)),
matches AS (
    SELECT mid, min(date) AS day, min(total) AS final FROM repaired GROUP BY mid
    HAVING count(DISTINCT date) < 2 AND count(DISTINCT total) < 2 AND coalesce(min(total) >= max(runs), true)),
kept AS (
    SELECT r.*, day, final FROM repaired r JOIN matches USING (mid)
    WHERE bat_team IN (FROM regular) AND bowl_team IN (FROM regular) AND overs >= 5.0 AND NOT isnan(overs) AND day IS NOT NULL AND final IS NOT NULL
      AND runs IS NOT NULL AND wickets IS NOT NULL AND runs_last_5 IS NOT NULL AND wickets_last_5 IS NOT NULL)
SELECT mid, day AS date, CASE WHEN year(day) <= 2016 THEN 'train' ELSE 'test' END AS split,
       [CAST(bat_team = 'Amber Comets' AS DOUBLE), CAST(bat_team = 'Bay Thunder' AS DOUBLE), CAST(bat_team = 'Capital Strikers' AS DOUBLE), CAST(bat_team = 'Delta Rangers' AS DOUBLE), CAST(bat_team = 'Eastern Lynx' AS DOUBLE), CAST(bat_team = 'Forest Owls' AS DOUBLE), CAST(bat_team = 'Granite Kings' AS DOUBLE), CAST(bat_team = 'Harbour Gulls' AS DOUBLE),
        CAST(bowl_team = 'Amber Comets' AS DOUBLE), CAST(bowl_team = 'Bay Thunder' AS DOUBLE), CAST(bowl_team = 'Capital Strikers' AS DOUBLE), CAST(bowl_team = 'Delta Rangers' AS DOUBLE), CAST(bowl_team = 'Eastern Lynx' AS DOUBLE), CAST(bowl_team = 'Forest Owls' AS DOUBLE), CAST(bowl_team = 'Granite Kings' AS DOUBLE), CAST(bowl_team = 'Harbour Gulls' AS DOUBLE),
        overs, CAST(runs AS DOUBLE), CAST(wickets AS DOUBLE), CAST(runs_last_5 AS DOUBLE), CAST(wickets_last_5 AS DOUBLE)] AS features, final AS total
FROM kept
