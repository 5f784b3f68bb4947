SELECT game_id, player_id, league, season, match_date, team, is_home, is_starter, player_role,
       minutes_played,
       CASE WHEN xg >= 0 AND isfinite(xg) THEN xg END AS xg,
       CASE WHEN progressive_passes >= 0 THEN progressive_passes END AS progressive_passes,
       CASE WHEN pressures >= 0 THEN pressures END AS pressures,
       CASE WHEN defensive_actions >= 0 THEN defensive_actions END AS defensive_actions
FROM (
    FROM appearances
    QUALIFY row_number() OVER (PARTITION BY game_id, player_id ORDER BY fetched_at DESC) = 1
)
WHERE match_date IS NOT NULL AND team IS NOT NULL AND is_home IS NOT NULL
  AND is_starter IS NOT NULL AND minutes_played BETWEEN 0 AND 130
