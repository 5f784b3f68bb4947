-- uses: match_features
SELECT grouping(league) = 1 AS is_total,
       coalesce(league, 'all') AS league, coalesce(season, 'all') AS season,
       count(*) AS n_matches, count(xg_diff_5) AS n_values,
       avg(xg_diff_5) AS mean_value, stddev_samp(xg_diff_5) AS std_value,
       min(xg_diff_5) AS min_value, quantile_cont(xg_diff_5, 0.25) AS q25,
       quantile_cont(xg_diff_5, 0.5) AS q50, quantile_cont(xg_diff_5, 0.75) AS q75,
       max(xg_diff_5) AS max_value
FROM match_features
GROUP BY GROUPING SETS ((league, season), ())
