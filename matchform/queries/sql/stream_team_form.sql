-- uses: team_xg
SELECT team, count(*) AS n_games, max(match_date) AS last_date,
       list_avg(list(xg_for - xg_against ORDER BY match_date DESC, game_id DESC)[:5])
           AS current_form
FROM team_xg
GROUP BY team
