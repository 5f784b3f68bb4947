-- uses: minutes_weighted_stats
SELECT game_id, team, match_date, count(earlier_game)::INT AS n_prior,
       avg(weighted_xg) AS form_xg, avg(weighted_passes) AS form_passes,
       avg(weighted_pressures) AS form_pressures, avg(weighted_defence) AS form_defence
FROM (
    SELECT g.game_id, g.team, g.match_date, e.game_id AS earlier_game,
           e.weighted_xg, e.weighted_passes, e.weighted_pressures, e.weighted_defence
    FROM minutes_weighted_stats g
    LEFT JOIN minutes_weighted_stats e ON e.team = g.team AND e.match_date < g.match_date
    QUALIFY row_number() OVER (
        PARTITION BY g.game_id, g.team ORDER BY e.match_date DESC, e.game_id DESC
    ) <= 5
)
GROUP BY game_id, team, match_date
