-- uses: match_features
SELECT 'typed_results' AS stage, count(*) AS n_rows, 11 AS n_columns, NULL::BIGINT AS n_with_feature
FROM typed_results
UNION ALL SELECT 'team_xg', count(*), 9, NULL FROM team_xg
UNION ALL SELECT 'reconcile_matches', count(*), 12, NULL FROM reconcile_matches
UNION ALL SELECT 'team_form', count(*), 4, count(xg_diff_roll) FROM team_form
UNION ALL SELECT 'match_features', count(*), 13, count(xg_diff_5) FROM match_features
