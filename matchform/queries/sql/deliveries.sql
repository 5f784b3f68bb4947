SELECT DISTINCT row_id, league, season,
       CASE WHEN regexp_full_match(date_text, ' *\d\d?/\d\d?/(\d{2}|\d{4}) *')
             AND date_text NOT LIKE '%/0000%'
            THEN try_strptime(trim(date_text), ['%d/%m/%y', '%d/%m/%Y'])::DATE END AS match_date,
       hometeam AS home_team, awayteam AS away_team, ftr AS result,
       CASE WHEN isfinite(COLUMNS('b365.')) THEN COLUMNS('b365.') END AS "\0",
       received_at
FROM results_raw
