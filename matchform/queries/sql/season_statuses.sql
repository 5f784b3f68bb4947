-- uses: first_downloads, result_file_audit, season_results, season_team_rows
SELECT f.league, f.season, file_id,
       CASE WHEN NOT is_usable THEN 'bad_file'
            WHEN (f.league, f.season) IN (
                SELECT (league, season) FROM season_results WHERE match_id IS NULL
            ) THEN 'unmapped_names'
            WHEN (f.league, f.season) IN (
                SELECT (league, season)
                FROM (SELECT *, unnest([home_team, away_team]) AS team FROM season_results)
                ANTI JOIN season_team_rows USING (league, season, team, match_date)
            ) THEN 'unmatched'
            WHEN (f.league, f.season) IN (
                SELECT (league, season) FROM season_team_rows WHERE n_that_day > 1
            ) THEN 'leakage'
            ELSE 'ok' END AS status
FROM first_downloads f JOIN result_file_audit USING (file_id)
