-- uses: baseline_scores
WITH scores AS (
    SELECT forecaster, count(*) AS n_test,
           avg(log_loss) AS log_loss, avg(brier) AS brier, avg(hit) AS accuracy
    FROM baseline_scores
    WHERE split = 'test' AND has_training
    GROUP BY forecaster
)
SELECT *,
       log_loss - (SELECT log_loss FROM scores WHERE forecaster = 'bookmaker') > 1e-9
           AS bookmaker_wins
FROM scores
