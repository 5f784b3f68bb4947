-- uses: training_feature_values
WITH centred AS (
    SELECT *, avg(amount) OVER (PARTITION BY feature) AS overall_mean,
           avg(amount) OVER of_class AS class_mean, amount > min(amount) OVER of_class AS differs
    FROM training_feature_values
    WHERE is_complete
    WINDOW of_class AS (PARTITION BY feature, result)
), anova AS (
    SELECT feature, count(DISTINCT result) AS k,
           CASE WHEN k > 1 AND bool_or(differs)
                THEN sum((class_mean - overall_mean) ^ 2) / (k - 1)
                     / (sum((amount - class_mean) ^ 2) / (count(*) - k)) END AS f_value
    FROM centred
    GROUP BY feature
)
SELECT feature, f_value,
       row_number() OVER (ORDER BY f_value DESC NULLS LAST, feature)::INT AS feature_rank,
       feature_rank <= 3 AND f_value IS NOT NULL AS is_selected
FROM (SELECT DISTINCT feature FROM training_feature_values) LEFT JOIN anova USING (feature)
