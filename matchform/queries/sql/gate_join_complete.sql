-- uses: unmatched_matches
SELECT league, season,
       row_number() OVER (of_season ORDER BY match_date, row_id)::INT AS example_no,
       row_id, match_date, home_team, away_team, missing_side,
       count(*) OVER of_season AS n_unmatched
FROM unmatched_matches
WINDOW of_season AS (PARTITION BY league, season)
QUALIFY example_no <= 5
