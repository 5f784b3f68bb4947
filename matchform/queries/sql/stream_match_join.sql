-- uses: candidates, reconcile_matches
SELECT match_id, row_id, c.result,
       CASE WHEN n_home_games = 0 OR n_away_games = 0 THEN 'waiting'
            WHEN n_home_games > 1 OR n_away_games > 1 THEN 'ambiguous'
            ELSE 'joined' END AS status,
       home_xg, away_xg
FROM candidates c LEFT JOIN reconcile_matches USING (match_id)
