-- uses: candidates
SELECT row_id, league, season, match_date, home_feed_name AS home_team, away_feed_name AS away_team,
       CASE WHEN n_away_games > 0 THEN 'home' WHEN n_home_games > 0 THEN 'away' ELSE 'both' END
           AS missing_side
FROM candidates
WHERE n_home_games = 0 OR n_away_games = 0
