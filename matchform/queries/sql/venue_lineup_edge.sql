-- uses: lineup_features, match_features, player_venue_splits, load_appearances
WITH sides AS (
    SELECT team, match_date, count(venue_form_xg) AS n, avg(venue_form_xg) AS form
    FROM load_appearances JOIN player_venue_splits USING (game_id, player_id)
    WHERE is_starter
    GROUP BY team, match_date
)
SELECT match_id, l.match_date, l.result, split,
       coalesce(h.n, 0) AS n_home, coalesce(a.n, 0) AS n_away,
       h.form AS home_venue_form, a.form AS away_venue_form,
       if(abs(h.form - a.form) <= 1e-12, 0, h.form - a.form) AS venue_edge
FROM lineup_features l
JOIN match_features USING (match_id)
LEFT JOIN sides h ON h.team = home_team AND h.match_date = l.match_date
LEFT JOIN sides a ON a.team = away_team AND a.match_date = l.match_date
