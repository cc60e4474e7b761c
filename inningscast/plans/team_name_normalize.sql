-- Team names repaired against the teams table, ignoring case and outer spaces.
WITH t AS (SELECT lower(trim(team_name)) AS k, team_name FROM teams)
SELECT d.mid, d.overs,
       coalesce(b.team_name, d.bat_team) AS bat_team,
       coalesce(o.team_name, d.bowl_team) AS bowl_team,
       coalesce(coalesce(b.team_name, d.bat_team) <> d.bat_team, false) AS bat_fixed,
       coalesce(coalesce(o.team_name, d.bowl_team) <> d.bowl_team, false) AS bowl_fixed
FROM deliveries d
LEFT JOIN t b ON lower(trim(d.bat_team)) = b.k
LEFT JOIN t o ON lower(trim(d.bowl_team)) = o.k
