-- uses: file_headers, typed_file_lines
SELECT file_id, league, season, octet_length(file_bytes) AS n_bytes,
       coalesce(array_to_string(missing, ','), '') AS missing_columns,
       coalesce(n_lines, 0) AS n_lines,
       coalesce(n_bad_dates, 0) AS n_bad_dates,
       len(missing) = 0 AND coalesce(n_bad_dates, 0) = 0 AS is_usable,
       file_bytes IS NOT DISTINCT FROM
           lag(file_bytes) OVER (PARTITION BY league, season ORDER BY fetched_at, file_id)
           AS is_unchanged
FROM result_files
JOIN file_headers USING (file_id)
LEFT JOIN (
    SELECT file_id, count(*) AS n_lines, count(*) - count(match_date) AS n_bad_dates
    FROM typed_file_lines GROUP BY file_id
) USING (file_id)
