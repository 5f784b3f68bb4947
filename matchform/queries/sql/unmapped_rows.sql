-- uses: typed_results
SELECT row_id, league, season, match_date, home_team, away_team,
       CASE WHEN a.feed_name IS NOT NULL THEN 'home'
            WHEN h.feed_name IS NOT NULL THEN 'away'
            ELSE 'both' END AS unknown_side
FROM typed_results
LEFT JOIN team_aliases h ON h.feed_name = home_team
LEFT JOIN team_aliases a ON a.feed_name = away_team
WHERE h.feed_name IS NULL OR a.feed_name IS NULL
