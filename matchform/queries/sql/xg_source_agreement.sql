-- uses: team_xg, load_appearances, valid_shots
SELECT game_id, team, schedule_xg, player_xg, shot_xg,
       list_count([schedule_xg, player_xg, shot_xg])::INT AS n_sources,
       CASE WHEN n_sources = 1 THEN 'single_source'
            WHEN greatest(schedule_xg, player_xg, shot_xg) - least(schedule_xg, player_xg, shot_xg)
                 > 0.25 + 1e-9 THEN 'disagree'
            ELSE 'agree' END AS status
FROM (SELECT game_id, team, xg_for AS schedule_xg FROM team_xg)
FULL JOIN (
    SELECT game_id, team, sum(xg) AS player_xg
    FROM load_appearances WHERE xg IS NOT NULL GROUP BY ALL
) USING (game_id, team)
FULL JOIN (SELECT game_id, team, sum(xg) AS shot_xg FROM valid_shots GROUP BY ALL)
    USING (game_id, team)
