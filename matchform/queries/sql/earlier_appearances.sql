-- uses: load_appearances
SELECT a.game_id, a.player_id, e.is_home AS was_home,
       e.xg, e.progressive_passes, e.pressures, e.defensive_actions,
       row_number() OVER (
           PARTITION BY a.game_id, a.player_id ORDER BY e.match_date DESC, e.game_id DESC
       ) AS recency,
       row_number() OVER (
           PARTITION BY a.game_id, a.player_id, e.is_home ORDER BY e.match_date DESC, e.game_id DESC
       ) AS recency_at_venue
FROM load_appearances a
JOIN load_appearances e
  ON e.player_id = a.player_id AND e.match_date < a.match_date AND e.minutes_played > 0
