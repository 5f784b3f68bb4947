-- uses: match_features, player_form
WITH sides AS (
    SELECT team, match_date,
           avg(form_xg) FILTER (is_starter) AS xg,
           avg(form_passes) FILTER (is_starter) AS passes,
           avg(form_pressures) FILTER (is_starter) AS pressures,
           avg(form_defence) FILTER (is_starter) AS defence,
           xg - avg(form_xg) FILTER (NOT is_starter) AS gap
    FROM player_form
    GROUP BY team, match_date
), edges AS (
    SELECT match_id, m.match_date, result, xg_diff_5,
           h.xg - a.xg AS xg_edge, h.passes - a.passes AS passes_edge,
           h.pressures - a.pressures AS pressures_edge, h.defence - a.defence AS defence_edge,
           h.gap - a.gap AS depth_edge
    FROM match_features m
    JOIN sides h ON h.team = home_team AND h.match_date = m.match_date
    JOIN sides a ON a.team = away_team AND a.match_date = m.match_date
)
SELECT match_id, match_date, result, xg_diff_5,
       if(abs(COLUMNS('.*_edge')) <= 1e-12, 0, COLUMNS('.*_edge')) AS "\0",
       xg_diff_5 + xg_edge + passes_edge + pressures_edge + defence_edge + depth_edge IS NOT NULL
           AND coalesce(result IN ('H', 'D', 'A'), false) AS is_complete,
       CASE WHEN row_number() OVER (ORDER BY match_date DESC, match_id DESC)
                 <= ceil(count(*) OVER () / 5)
            THEN 'test' ELSE 'train' END AS split
FROM edges
