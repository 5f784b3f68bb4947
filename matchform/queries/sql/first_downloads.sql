SELECT *
FROM result_files
QUALIFY row_number() OVER (PARTITION BY league, season ORDER BY fetched_at, file_id) = 1
