-- uses: reconcile_matches, team_form
SELECT m.*, h.xg_diff_roll - a.xg_diff_roll AS xg_diff_5
FROM reconcile_matches m
JOIN team_form h ON h.team = home_team AND h.match_date = m.match_date
JOIN team_form a ON a.team = away_team AND a.match_date = m.match_date
