-- uses: featured_sides, earlier_games
SELECT match_id, side, recency, team, game_id, game_date, margin
FROM featured_sides JOIN earlier_games USING (team, match_date)
WHERE recency <= 5
