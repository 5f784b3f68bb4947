-- uses: load_appearances
SELECT game_id, team, min(match_date) AS match_date,
       count(minutes) AS n_played, sum(minutes_played)::BIGINT AS total_minutes,
       sum(xg * minutes) / sum(minutes) FILTER (xg IS NOT NULL) AS weighted_xg,
       sum(progressive_passes * minutes) / sum(minutes) FILTER (progressive_passes IS NOT NULL)
           AS weighted_passes,
       sum(pressures * minutes) / sum(minutes) FILTER (pressures IS NOT NULL)
           AS weighted_pressures,
       sum(defensive_actions * minutes) / sum(minutes) FILTER (defensive_actions IS NOT NULL)
           AS weighted_defence
FROM (SELECT *, nullif(minutes_played, 0)::DOUBLE AS minutes FROM load_appearances)
GROUP BY game_id, team
