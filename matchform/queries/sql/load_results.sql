-- uses: typed_file_lines, result_file_audit, first_downloads
SELECT * EXCLUDE (file_id)
FROM typed_file_lines
WHERE file_id IN (SELECT file_id FROM first_downloads)
  AND file_id IN (SELECT file_id FROM result_file_audit WHERE is_usable)
