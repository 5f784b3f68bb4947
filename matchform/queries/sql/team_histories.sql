-- uses: team_xg
SELECT team, count(*) AS n_games, min(match_date) AS first_date, max(match_date) AS last_date,
       list(struct_pack(match_date, game_id, xg_for, xg_against) ORDER BY match_date, game_id)
           AS history
FROM team_xg
GROUP BY team
