-- uses: deliveries, candidates
SELECT row_id, d.league, d.season,
       CASE WHEN d.match_date IS NULL THEN 'bad_date'
            WHEN d.home_team IS NULL OR d.away_team IS NULL THEN 'missing_team'
            WHEN h.feed_name IS NULL OR a.feed_name IS NULL THEN 'unmapped_name'
            WHEN match_id IS NULL THEN 'superseded'
            WHEN n_home_games = 0 OR n_away_games = 0 THEN 'no_xg'
            WHEN n_home_games > 1 OR n_away_games > 1 THEN 'ambiguous_xg' END AS reason
FROM deliveries d
LEFT JOIN candidates USING (row_id)
LEFT JOIN team_aliases h ON h.feed_name = d.home_team
LEFT JOIN team_aliases a ON a.feed_name = d.away_team
WHERE reason IS NOT NULL
