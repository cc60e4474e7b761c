-- Requests that repeat the same state of play under different ids.
SELECT min(state_id) AS first_state_id, count(*) AS requests, list(state_id ORDER BY state_id) AS state_ids
FROM match_states
GROUP BY match_date, bat_team, bowl_team, overs, runs, wickets, runs_last_5, wickets_last_5
HAVING count(*) >= 2
