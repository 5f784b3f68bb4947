-- uses: typed_results, team_xg
SELECT CASE WHEN h.feed_name IS NULL THEN home_team ELSE away_team END AS feed_name,
       opponent AS suggested_name, count(*) AS n_votes,
       (sum(count(*)) OVER of_name)::BIGINT AS total_votes
FROM typed_results r
LEFT JOIN team_aliases h ON h.feed_name = home_team
LEFT JOIN team_aliases a ON a.feed_name = away_team
JOIN team_xg t
  ON t.team = coalesce(h.canonical_name, a.canonical_name) AND t.match_date = r.match_date
 AND t.is_home = (h.feed_name IS NOT NULL)
WHERE (h.feed_name IS NULL) <> (a.feed_name IS NULL)
GROUP BY 1, 2
WINDOW of_name AS (PARTITION BY CASE WHEN h.feed_name IS NULL THEN home_team ELSE away_team END)
QUALIFY row_number() OVER (of_name ORDER BY count(*) DESC, opponent) = 1
