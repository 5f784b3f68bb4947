-- uses: team_xg
SELECT game_id, team, match_date, opponent, n_preceding
FROM (
    SELECT *,
           row_number() OVER (PARTITION BY team ORDER BY match_date, game_id) - 1 AS n_preceding,
           min(match_date) OVER (PARTITION BY team) AS first_date
    FROM team_xg
)
QUALIFY min(n_preceding) OVER (PARTITION BY game_id) > 0 AND match_date = first_date
