-- uses: match_features
SELECT league, season,
       (row_number() OVER (of_season ORDER BY match_date, match_id)
            - greatest(count(*) OVER of_season - 20, 0))::INT AS row_no,
       match_date, home_team, away_team, result, xg_diff_5
FROM match_features
WHERE xg_diff_5 IS NOT NULL
WINDOW of_season AS (PARTITION BY league, season)
QUALIFY row_no >= 1
