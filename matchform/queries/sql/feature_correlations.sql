-- uses: training_feature_values
WITH names AS (SELECT DISTINCT feature FROM training_feature_values),
pairs AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b, a.amount AS x, b.amount AS y
    FROM training_feature_values a JOIN training_feature_values b USING (match_id)
)
SELECT feature_a, feature_b, count(x) AS n_pairs,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM names a(feature_a)
JOIN names b(feature_b) ON feature_a < feature_b
LEFT JOIN pairs USING (feature_a, feature_b)
GROUP BY feature_a, feature_b
