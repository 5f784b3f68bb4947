-- uses: upsert_schedule, earlier_games
WITH form AS (
    SELECT team, match_date, avg(margin) AS form FROM earlier_games WHERE recency <= 5 GROUP BY ALL
)
SELECT game_id, g.match_date, home_team, away_team,
       h.form AS home_form, a.form AS away_form, h.form - a.form AS xg_diff_5
FROM upsert_schedule g
LEFT JOIN form h ON h.team = home_team AND h.match_date = g.match_date
LEFT JOIN form a ON a.team = away_team AND a.match_date = g.match_date
WHERE NOT is_result AND kickoff IS NOT NULL AND home_team <> away_team
