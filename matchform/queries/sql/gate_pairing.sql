-- uses: reconcile_matches, team_xg
SELECT match_id,
       CASE WHEN h.game_id <> a.game_id THEN 'different_games' ELSE 'sides_reversed' END AS fault,
       h.game_id AS home_game_id, a.game_id AS away_game_id,
       a.xg_for AS away_xg, h.xg_against AS away_xg_check
FROM reconcile_matches m
JOIN team_xg h ON h.team = home_team AND h.match_date = m.match_date
JOIN team_xg a ON a.team = away_team AND a.match_date = m.match_date
WHERE h.game_id <> a.game_id OR NOT h.is_home
