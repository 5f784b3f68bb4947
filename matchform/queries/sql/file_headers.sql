-- uses: file_lines
SELECT file_id, fields AS header,
       [name FOR name IN ['Date', 'HomeTeam', 'AwayTeam', 'FTR', 'B365H', 'B365D', 'B365A']
        IF list_position(fields, name) IS NULL] AS missing
FROM file_lines
WHERE line_no = 1
