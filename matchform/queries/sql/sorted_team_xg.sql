-- uses: team_xg
SELECT row_number() OVER (ORDER BY match_date, team, game_id) AS sort_position,
       game_id, match_date, team, xg_for, xg_against
FROM team_xg
