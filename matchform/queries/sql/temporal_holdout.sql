-- uses: reconcile_matches
SELECT match_id, league, season, match_date,
       CASE WHEN row_number() OVER (ORDER BY match_date DESC, match_id DESC)
                 <= ceil(count(*) OVER () / 5)
            THEN 'test' ELSE 'train' END AS split,
       CASE WHEN row_number() OVER (of_season ORDER BY match_date DESC, match_id DESC)
                 <= ceil(count(*) OVER of_season / 5)
            THEN 'test' ELSE 'train' END AS season_split
FROM reconcile_matches
WINDOW of_season AS (PARTITION BY league, season)
