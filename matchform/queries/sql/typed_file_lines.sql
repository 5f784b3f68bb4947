-- uses: scan_results_csv
SELECT file_id, league, season,
       CASE WHEN regexp_full_match(date_text, ' *\d\d?/\d\d?/(\d{2}|\d{4}) *')
             AND date_text NOT LIKE '%/0000%'
            THEN try_strptime(trim(date_text), ['%d/%m/%y', '%d/%m/%Y'])::DATE END AS match_date,
       home_team, away_team, result,
       CASE WHEN regexp_full_match(COLUMNS('b365.'), '[ 0-9.eE+-]*')
             AND isfinite(TRY_CAST(COLUMNS('b365.') AS DOUBLE))
            THEN TRY_CAST(COLUMNS('b365.') AS DOUBLE) END AS "\0"
FROM scan_results_csv
