-- uses: match_features
SELECT league, season,
       row_number() OVER (PARTITION BY league, season ORDER BY match_date, match_id)::INT AS row_no,
       match_id, match_date, home_team, away_team, xg_diff_5
FROM match_features
QUALIFY row_no <= 10
