-- uses: team_xg
WITH RECURSIVE links AS (SELECT DISTINCT team, opponent FROM team_xg),
reachable AS (
    SELECT team, team AS other FROM links
    UNION
    SELECT r.team, l.opponent FROM reachable r JOIN links l ON l.team = r.other
), pools AS (SELECT team, min(other) AS pool_name FROM reachable GROUP BY team)
SELECT team, pool_name, n_teams, n_games, n_leagues
FROM pools
JOIN (
    SELECT pool_name, count(DISTINCT team) AS n_teams, count(DISTINCT game_id) AS n_games,
           count(DISTINCT league) AS n_leagues
    FROM team_xg JOIN pools USING (team)
    GROUP BY pool_name
) USING (pool_name)
