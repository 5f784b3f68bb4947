-- uses: typed_file_lines, newest_usable_files
SELECT league, season, file_id, count(match_date) AS n_results,
       count(*) FILTER (result = 'H') AS n_home,
       count(*) FILTER (result = 'D') AS n_draw,
       count(*) FILTER (result = 'A') AS n_away,
       max(match_date) AS last_date
FROM newest_usable_files LEFT JOIN typed_file_lines USING (league, season, file_id)
GROUP BY league, season, file_id
