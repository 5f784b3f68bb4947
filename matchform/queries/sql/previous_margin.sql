-- uses: team_xg
SELECT game_id, team, match_date, xg_for - xg_against AS margin,
       lag(xg_for - xg_against) OVER in_order AS previous_margin,
       (match_date - lag(match_date) OVER in_order)::INT AS days_since
FROM team_xg
WINDOW in_order AS (PARTITION BY team ORDER BY match_date, game_id)
