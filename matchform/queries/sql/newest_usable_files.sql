-- uses: result_file_audit
SELECT league, season, file_id
FROM result_files
WHERE file_id IN (SELECT file_id FROM result_file_audit WHERE is_usable)
QUALIFY row_number() OVER (PARTITION BY league, season ORDER BY fetched_at DESC, file_id DESC) = 1
