-- uses: reconcile_matches, earlier_games
WITH form AS (
    SELECT team, match_date,
           avg(margin) FILTER (recency <= 1) AS w1, avg(margin) FILTER (recency <= 3) AS w3,
           avg(margin) FILTER (recency <= 5) AS w5, avg(margin) FILTER (recency <= 10) AS w10,
           avg(margin) FILTER (recency <= 20) AS w20
    FROM earlier_games GROUP BY team, match_date
)
SELECT match_id, h.w1 - a.w1 AS xg_diff_1, h.w3 - a.w3 AS xg_diff_3, h.w5 - a.w5 AS xg_diff_5,
       h.w10 - a.w10 AS xg_diff_10, h.w20 - a.w20 AS xg_diff_20
FROM reconcile_matches m
LEFT JOIN form h ON h.team = home_team AND h.match_date = m.match_date
LEFT JOIN form a ON a.team = away_team AND a.match_date = m.match_date
