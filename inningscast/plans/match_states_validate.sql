-- Every failed check of each forecast request.
WITH c AS (
  SELECT state_id,
    bat_team IS NULL OR bowl_team IS NULL OR bat_team NOT IN ('Amber Comets', 'Bay Thunder', 'Capital Strikers', 'Delta Rangers', 'Eastern Lynx', 'Forest Owls', 'Granite Kings', 'Harbour Gulls') OR bowl_team NOT IN ('Amber Comets', 'Bay Thunder', 'Capital Strikers', 'Delta Rangers', 'Eastern Lynx', 'Forest Owls', 'Granite Kings', 'Harbour Gulls') AS unknown_team,
    coalesce(bat_team = bowl_team, false) AS same_team,
    overs IS NULL OR isnan(overs) OR overs < 0 OR overs >= 20 OR round(10 * (overs - floor(overs))) > 6 AS bad_overs,
    wickets IS NULL OR wickets_last_5 IS NULL OR wickets < 0 OR wickets > 10 OR wickets_last_5 < 0 OR wickets_last_5 > wickets AS bad_wickets,
    runs IS NULL OR runs_last_5 IS NULL OR runs < 0 OR runs_last_5 < 0 OR runs_last_5 > runs AS bad_runs
  FROM match_states
)
SELECT state_id, 'unknown_team' AS reason FROM c WHERE unknown_team
UNION ALL SELECT state_id, 'same_team' FROM c WHERE same_team
UNION ALL SELECT state_id, 'bad_overs' FROM c WHERE bad_overs
UNION ALL SELECT state_id, 'bad_wickets' FROM c WHERE bad_wickets
UNION ALL SELECT state_id, 'bad_runs' FROM c WHERE bad_runs
