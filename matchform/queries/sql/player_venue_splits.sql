-- uses: load_appearances, earlier_appearances
SELECT game_id, player_id, is_home,
       (count(*) FILTER (was_home))::INT AS n_home, (count(*) FILTER (NOT was_home))::INT AS n_away,
       avg(e.xg) FILTER (was_home) AS home_form_xg, avg(e.xg) FILTER (NOT was_home) AS away_form_xg,
       avg(e.xg) FILTER (was_home = is_home) AS venue_form_xg
FROM load_appearances
LEFT JOIN (FROM earlier_appearances WHERE recency_at_venue <= 5) e USING (game_id, player_id)
GROUP BY game_id, player_id, is_home
