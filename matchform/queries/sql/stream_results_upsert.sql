-- uses: upsert_results
SELECT * EXCLUDE (n_versions, first_received_at) FROM upsert_results
