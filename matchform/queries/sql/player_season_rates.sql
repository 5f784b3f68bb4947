-- uses: load_appearances
WITH rates AS (
    SELECT league, season, player_id, count(*) AS n_games,
           sum(minutes_played)::BIGINT AS total_minutes,
           90 * sum(xg) / sum(minutes_played) FILTER (xg IS NOT NULL) AS xg_per90,
           90 * sum(progressive_passes)
               / sum(minutes_played) FILTER (progressive_passes IS NOT NULL) AS passes_per90,
           90 * sum(pressures)
               / sum(minutes_played) FILTER (pressures IS NOT NULL) AS pressures_per90,
           90 * sum(defensive_actions)
               / sum(minutes_played) FILTER (defensive_actions IS NOT NULL) AS defence_per90
    FROM load_appearances
    WHERE minutes_played > 0
    GROUP BY league, season, player_id
)
SELECT r.*, CASE WHEN r.xg_per90 IS NOT NULL THEN 1 + count(better.player_id) END AS xg_rank
FROM rates r
LEFT JOIN rates better
  ON better.league = r.league AND better.season = r.season AND better.xg_per90 > r.xg_per90 + 1e-12
GROUP BY 1, 2, 3, 4, 5, 6, 7, 8, 9
