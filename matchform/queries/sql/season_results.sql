-- uses: load_results, aliases_with_slugs
SELECT r.* REPLACE (h.canonical_name AS home_team, a.canonical_name AS away_team),
       match_date::VARCHAR || '_' || h.slug || '_' || a.slug AS match_id
FROM load_results r
LEFT JOIN aliases_with_slugs h ON h.feed_name = r.home_team
LEFT JOIN aliases_with_slugs a ON a.feed_name = r.away_team
