-- uses: season_statuses, season_features
SELECT league, season, file_id, status, coalesce(COLUMNS('^n_.*'), 0) AS "\0"
FROM season_statuses
LEFT JOIN (SELECT league, season, count(*) AS n_results FROM load_results GROUP BY ALL)
    USING (league, season)
LEFT JOIN (SELECT league, season, count(*) AS n_team_rows FROM team_xg GROUP BY ALL)
    USING (league, season)
LEFT JOIN (
    SELECT league, season, count(*) AS n_matches, count(xg_diff_5) AS n_features
    FROM season_features GROUP BY ALL
) USING (league, season)
