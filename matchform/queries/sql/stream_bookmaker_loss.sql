-- uses: upsert_results
SELECT league, date_trunc('month', match_date)::DATE AS month_start, count(*) AS n_matches,
       avg(-ln(greatest(CASE result WHEN 'H' THEN h WHEN 'D' THEN d ELSE a END, 1e-15)))
           AS log_loss,
       avg((h - (result = 'H')::INT) ^ 2 + (d - (result = 'D')::INT) ^ 2
           + (a - (result = 'A')::INT) ^ 2) AS brier
FROM (
    SELECT *, 1 / b365h + 1 / b365d + 1 / b365a AS overround,
           1 / b365h / overround AS h, 1 / b365d / overround AS d, 1 / b365a / overround AS a
    FROM upsert_results
    WHERE result IN ('H', 'D', 'A') AND b365h > 0 AND b365d > 0 AND b365a > 0
)
GROUP BY 1, 2
