-- uses: upcoming_fixture_form, load_appearances
WITH days AS (
    SELECT DISTINCT unnest([home_team, away_team]) AS team, match_date AS day
    FROM upcoming_fixture_form
), expected AS (
    SELECT d.team, day, game_id AS sheet_id, player_id, is_starter AS starts
    FROM days d JOIN load_appearances a ON a.team = d.team AND match_date < day
    QUALIFY rank() OVER (PARTITION BY d.team, day ORDER BY match_date DESC, game_id DESC) = 1
), earlier AS (
    SELECT x.*, xg, progressive_passes, pressures, defensive_actions
    FROM expected x
    LEFT JOIN load_appearances e
      ON e.player_id = x.player_id AND match_date < day AND minutes_played > 0
    QUALIFY row_number() OVER (
        PARTITION BY x.team, day, x.player_id ORDER BY match_date DESC, game_id DESC
    ) <= 5
), form AS (
    SELECT team, day, sheet_id, player_id, starts, avg(xg) AS form_xg,
           avg(progressive_passes) AS form_passes, avg(pressures) AS form_pressures,
           avg(defensive_actions) AS form_defence
    FROM earlier
    GROUP BY ALL
), sides AS (
    SELECT team, day, sheet_id,
           avg(form_xg) FILTER (starts) AS xg,
           avg(form_passes) FILTER (starts) AS passes,
           avg(form_pressures) FILTER (starts) AS pressures,
           avg(form_defence) FILTER (starts) AS defence,
           xg - avg(form_xg) FILTER (NOT starts) AS gap
    FROM form
    GROUP BY team, day, sheet_id
), edges AS (
    SELECT game_id, match_date, h.sheet_id AS home_sheet_id, a.sheet_id AS away_sheet_id,
           h.xg - a.xg AS xg_edge, h.passes - a.passes AS passes_edge,
           h.pressures - a.pressures AS pressures_edge, h.defence - a.defence AS defence_edge,
           h.gap - a.gap AS depth_edge
    FROM upcoming_fixture_form
    LEFT JOIN sides h ON h.team = home_team AND h.day = match_date
    LEFT JOIN sides a ON a.team = away_team AND a.day = match_date
)
SELECT game_id, match_date, home_sheet_id, away_sheet_id,
       if(abs(COLUMNS('.*_edge')) <= 1e-12, 0, COLUMNS('.*_edge')) AS "\0"
FROM edges
