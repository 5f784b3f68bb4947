-- uses: candidates, team_xg
SELECT match_id, c.match_date, game_id, t.match_date AS game_date,
       (t.match_date - c.match_date)::INT AS days_off
FROM candidates c JOIN team_xg t ON t.is_home AND t.team = home_team AND t.opponent = away_team
WHERE (n_home_games = 0 OR n_away_games = 0) AND abs(days_off) BETWEEN 1 AND 3
QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY abs(days_off), days_off, game_id) = 1
