-- uses: typed_results
SELECT *, count(*) OVER versions AS n_versions, min(received_at) OVER versions AS first_received_at
FROM typed_results
WINDOW versions AS (PARTITION BY match_date, home_team, away_team)
QUALIFY row_number() OVER (versions ORDER BY received_at DESC, row_id DESC) = 1
