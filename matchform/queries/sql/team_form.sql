-- uses: team_xg, earlier_games
SELECT team, match_date, count(recency)::INT AS n_prior, avg(margin) AS xg_diff_roll
FROM (SELECT DISTINCT team, match_date FROM team_xg)
LEFT JOIN (FROM earlier_games WHERE recency <= 5) USING (team, match_date)
GROUP BY team, match_date
