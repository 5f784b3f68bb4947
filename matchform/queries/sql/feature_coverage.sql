-- uses: match_features, team_form
SELECT league, season, count(*) AS n_matches, count(xg_diff_5) AS n_with_feature,
       count(*) FILTER (h.n_prior = 5 AND a.n_prior = 5) AS n_with_full_window
FROM match_features m
JOIN team_form h ON h.team = home_team AND h.match_date = m.match_date
JOIN team_form a ON a.team = away_team AND a.match_date = m.match_date
GROUP BY league, season
