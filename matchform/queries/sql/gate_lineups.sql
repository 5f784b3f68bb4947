-- uses: reconcile_matches, load_appearances
WITH sides AS (
    SELECT match_id, match_date,
           unnest(['home', 'away']) AS side, unnest([home_team, away_team]) AS team
    FROM reconcile_matches SEMI JOIN appearances USING (league, season)
), listed AS (
    SELECT *, count(DISTINCT team) OVER (PARTITION BY player_id, match_date) > 1 AS is_shared
    FROM load_appearances
), checked AS (
    SELECT match_id, side, team, count(player_id) AS n_listed,
           count(*) FILTER (is_starter) AS n_starters, count(DISTINCT game_id) AS n_games,
           CASE WHEN n_listed = 0 THEN 'no_sheet'
                WHEN n_games > 1 THEN 'several_games'
                WHEN bool_or(is_home <> (side = 'home')) THEN 'wrong_side'
                WHEN bool_or(is_shared) THEN 'shared_player'
                WHEN n_starters <> 11 THEN 'not_eleven' END AS fault
    FROM sides LEFT JOIN listed USING (team, match_date)
    GROUP BY match_id, side, team
)
SELECT match_id, side, team, fault, n_listed, n_starters, n_games
FROM checked
WHERE fault IS NOT NULL
