-- uses: match_features
WITH as_fetched AS (
    SELECT cutoff, s.*
    FROM (SELECT DISTINCT match_date AS cutoff FROM match_features)
    JOIN xg_schedule s ON fetched_at < cutoff
    QUALIFY row_number() OVER (PARTITION BY cutoff, game_id ORDER BY fetched_at DESC) = 1
), known AS (
    SELECT cutoff, kickoff::DATE AS played_on, game_id, unnest([home_team, away_team]) AS team,
           unnest([home_xg - away_xg, away_xg - home_xg]) AS margin
    FROM as_fetched
    WHERE is_result AND kickoff < cutoff AND home_team <> away_team
      AND isfinite(home_xg) AND isfinite(away_xg)
), latest AS (
    FROM known
    QUALIFY row_number() OVER (PARTITION BY cutoff, team ORDER BY played_on DESC, game_id DESC) <= 5
), form AS (
    SELECT cutoff, team, count(*)::INT AS n, avg(margin) AS form FROM latest GROUP BY ALL
)
SELECT match_id, match_date, coalesce(h.n, 0) AS n_home, coalesce(a.n, 0) AS n_away,
       if(abs(h.form - a.form) <= 1e-12, 0, h.form - a.form) AS known_xg_diff_5,
       coalesce(abs(known_xg_diff_5 - xg_diff_5) > 1e-9, known_xg_diff_5 IS DISTINCT FROM xg_diff_5)
           AS uses_hindsight
FROM match_features
LEFT JOIN form h ON h.team = home_team AND h.cutoff = match_date
LEFT JOIN form a ON a.team = away_team AND a.cutoff = match_date
