SELECT game_id, league, season, kickoff, kickoff::DATE AS match_date, home_team, away_team,
       CASE WHEN isfinite(home_xg) THEN home_xg END AS home_xg,
       CASE WHEN isfinite(away_xg) THEN away_xg END AS away_xg,
       is_result, fetched_at,
       count(DISTINCT fetched_at) OVER (PARTITION BY game_id) AS n_fetches
FROM xg_schedule
QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY fetched_at DESC) = 1
