-- uses: first_downloads
SELECT league, season, file_id, fetched_at,
       octet_length(file_bytes) AS n_bytes, sha256(file_bytes) AS content_sha256,
       (SELECT count(*) - 1 FROM result_files r WHERE r.league = f.league AND r.season = f.season)
           AS n_skipped
FROM first_downloads f
