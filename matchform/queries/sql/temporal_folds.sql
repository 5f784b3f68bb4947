-- uses: temporal_holdout
SELECT fold::INT AS fold, match_id, match_date,
       CASE WHEN block < fold THEN 'train' ELSE 'validate' END AS fold_role
FROM (
    SELECT *, unnest(generate_series(1, 5)) AS fold
    FROM (
        SELECT *, 6 * (rank() OVER (ORDER BY match_date) - 1) // count(*) OVER () AS block
        FROM temporal_holdout
        WHERE split = 'train'
    )
)
WHERE block <= fold
