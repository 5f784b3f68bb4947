-- uses: typed_results
SELECT feed_name, count(DISTINCT row_id) AS n_rows,
       min(match_date) AS first_date, max(match_date) AS last_date,
       feed_name IN (SELECT canonical_name FROM team_aliases) AS is_canonical,
       row_number() OVER (ORDER BY feed_name) AS sort_position
FROM (SELECT row_id, match_date, unnest([home_team, away_team]) AS feed_name FROM typed_results)
ANTI JOIN team_aliases USING (feed_name)
GROUP BY feed_name
