-- uses: load_appearances, earlier_appearances
SELECT game_id, player_id, match_date, team, is_starter, count(recency)::INT AS n_prior,
       avg(e.xg) AS form_xg, avg(e.progressive_passes) AS form_passes,
       avg(e.pressures) AS form_pressures, avg(e.defensive_actions) AS form_defence
FROM load_appearances
LEFT JOIN (FROM earlier_appearances WHERE recency <= 5) e USING (game_id, player_id)
GROUP BY game_id, player_id, match_date, team, is_starter
