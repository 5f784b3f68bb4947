-- uses: valid_shots
WITH timed AS (FROM valid_shots WHERE match_minute >= 0)
SELECT m.game_id, m.team, m.match_minute,
       count(*) FILTER (s.team = m.team AND s.match_minute = m.match_minute) AS n_shots,
       sum(xg) FILTER (s.team = m.team AND s.match_minute = m.match_minute) AS minute_xg,
       sum(xg) FILTER (s.team = m.team) AS running_xg,
       coalesce(sum(xg) FILTER (s.team <> m.team), 0) AS running_xg_against,
       count(*) FILTER (s.team = m.team AND shot_outcome = 'goal') AS running_goals
FROM (SELECT DISTINCT game_id, team, match_minute FROM timed) m
JOIN timed s ON s.game_id = m.game_id AND s.match_minute <= m.match_minute
GROUP BY m.game_id, m.team, m.match_minute
