-- uses: typed_results, aliases_with_slugs, team_xg
SELECT *,
       (SELECT count(*) FROM team_xg t WHERE t.team = home_team AND t.match_date = c.match_date)
           AS n_home_games,
       (SELECT count(*) FROM team_xg t WHERE t.team = away_team AND t.match_date = c.match_date)
           AS n_away_games
FROM (
    SELECT r.* REPLACE (h.canonical_name AS home_team, a.canonical_name AS away_team),
           h.feed_name AS home_feed_name, a.feed_name AS away_feed_name,
           match_date::VARCHAR || '_' || h.slug || '_' || a.slug AS match_id
    FROM typed_results r
    JOIN aliases_with_slugs h ON h.feed_name = r.home_team
    JOIN aliases_with_slugs a ON a.feed_name = r.away_team
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY received_at DESC, row_id DESC) = 1
) c
