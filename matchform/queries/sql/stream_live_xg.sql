-- uses: valid_shots
SELECT game_id, team,
       CASE WHEN match_minute <= 15 THEN 1 WHEN match_minute <= 30 THEN 2
            WHEN match_minute <= 45 THEN 3 WHEN match_minute <= 60 THEN 4
            WHEN match_minute <= 75 THEN 5 ELSE 6 END AS period_no,
       count(*) AS n_shots, sum(xg) AS period_xg, max(xg) AS best_chance,
       count(*) FILTER (shot_outcome = 'goal') AS n_goals
FROM valid_shots
WHERE match_minute >= 0
GROUP BY 1, 2, 3
