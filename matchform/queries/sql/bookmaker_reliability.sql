-- uses: reconcile_matches, implied_probabilities
SELECT outcome, least(floor(10 * p + 1e-9), 9)::INT AS bin_no,
       count(*) AS n_forecasts, avg(p) AS mean_p,
       count(*) FILTER (outcome = result) AS n_happened,
       avg((outcome = result)::INT) AS observed_rate
FROM (
    SELECT result, unnest(['H', 'D', 'A']) AS outcome, unnest([p_home, p_draw, p_away]) AS p
    FROM reconcile_matches JOIN implied_probabilities USING (match_id)
    WHERE result IN ('H', 'D', 'A') AND p_home IS NOT NULL
)
GROUP BY 1, 2
