-- uses: team_xg
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY team ORDER BY match_date, game_id) AS game_no
    FROM team_xg
)
SELECT team, (game_no + 99) // 100 AS chunk_no,
       count(*) AS n_games, min(match_date) AS first_date, max(match_date) AS last_date,
       list(struct_pack(match_date, game_id, xg_for, xg_against) ORDER BY game_no) AS history
FROM numbered
GROUP BY team, chunk_no
