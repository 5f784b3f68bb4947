SELECT request_id, league_code, season_code,
       CASE WHEN league_code IS NULL THEN 'unknown_league'
            WHEN season_code IS NULL THEN 'bad_season'
            WHEN is_cached THEN 'cached'
            ELSE 'to_fetch' END AS status,
       season_code || '/' || league_code || '.csv' AS feed_path,
       CASE WHEN feed_path IS NOT NULL
            THEN 'footballdata_' || replace(league, ' ', '_') || '_' || season || '.csv'
            END AS cache_name
FROM (
    SELECT *,
           string_split(season, '-') AS years,
           CASE WHEN len(years) = 2 THEN right(years[1], 2) || right(years[2], 2) END
               AS season_code,
           EXISTS (FROM result_files f WHERE f.league = r.league AND f.season = r.season)
               AS is_cached
    FROM load_requests r
)
LEFT JOIN league_codes USING (league)
