-- uses: baseline_scores
SELECT league, season, count(*) AS n_test,
       avg(log_loss) AS log_loss, avg(brier) AS brier, avg(hit) AS accuracy
FROM baseline_scores
WHERE forecaster = 'bookmaker' AND season_split = 'test'
GROUP BY league, season
