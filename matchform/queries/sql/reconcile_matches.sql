-- uses: candidates, team_xg
SELECT match_id, c.league, c.season, c.match_date, home_team, away_team, result,
       b365h, b365d, b365a, h.xg_for AS home_xg, a.xg_for AS away_xg
FROM candidates c
JOIN team_xg h ON h.team = home_team AND h.match_date = c.match_date
JOIN team_xg a ON a.team = away_team AND a.match_date = c.match_date
WHERE n_home_games = 1 AND n_away_games = 1
