-- uses: deliveries
SELECT league, season, count(*) AS n_rows,
       count(*) FILTER (result IS NULL OR result NOT IN ('H', 'D', 'A')) AS n_bad_result,
       count(*) FILTER (prices = 'missing') AS n_missing_price,
       count(*) FILTER (prices = 'bad') AS n_bad_price,
       count(*) FILTER (prices = 'good') AS n_priced,
       min(overround) AS min_overround, avg(overround) AS mean_overround,
       max(overround) AS max_overround
FROM (
    SELECT *,
           CASE WHEN b365h IS NULL OR b365d IS NULL OR b365a IS NULL THEN 'missing'
                WHEN least(b365h, b365d, b365a) <= 1 THEN 'bad'
                ELSE 'good' END AS prices,
           CASE WHEN prices = 'good' THEN 1 / b365h + 1 / b365d + 1 / b365a END AS overround
    FROM deliveries
)
GROUP BY league, season
