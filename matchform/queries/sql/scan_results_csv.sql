-- uses: file_lines, file_headers
SELECT file_id, league, season,
       fields[list_position(header, 'Date')] AS date_text,
       fields[list_position(header, 'HomeTeam')] AS home_team,
       fields[list_position(header, 'AwayTeam')] AS away_team,
       fields[list_position(header, 'FTR')] AS result,
       fields[list_position(header, 'B365H')] AS b365h,
       fields[list_position(header, 'B365D')] AS b365d,
       fields[list_position(header, 'B365A')] AS b365a
FROM file_lines JOIN file_headers USING (file_id) JOIN result_files USING (file_id)
WHERE line_no > 1 AND len(missing) = 0
  AND coalesce(date_text, home_team, away_team, result, b365h, b365d, b365a) IS NOT NULL
