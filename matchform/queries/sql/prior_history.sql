-- uses: featured_sides, earlier_games
SELECT match_id, side, team, count(*) AS n_earlier,
       min(game_date) AS first_date, max(game_date) AS last_date,
       avg(xg_for) AS mean_xg_for, avg(xg_against) AS mean_xg_against
FROM featured_sides JOIN earlier_games USING (team, match_date)
GROUP BY match_id, side, team
