-- uses: team_xg
SELECT league, season, team, match_date, xg_for,
       count(*) OVER (PARTITION BY league, season, team, match_date) AS n_that_day,
       avg(xg_for - xg_against) OVER (
           PARTITION BY league, season, team ORDER BY match_date, game_id
           ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING
       ) AS form
FROM team_xg
