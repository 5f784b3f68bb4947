-- uses: match_features
SELECT match_id, match_date,
       unnest(['home', 'away']) AS side, unnest([home_team, away_team]) AS team
FROM match_features
WHERE xg_diff_5 IS NOT NULL
