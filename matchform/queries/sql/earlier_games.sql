-- uses: team_xg, upsert_schedule
SELECT d.team, d.match_date, g.game_id, g.match_date AS game_date, xg_for, xg_against,
       xg_for - xg_against AS margin,
       row_number() OVER (
           PARTITION BY d.team, d.match_date ORDER BY g.match_date DESC, g.game_id DESC
       )::INT AS recency
FROM (SELECT DISTINCT unnest([home_team, away_team]) AS team, match_date FROM upsert_schedule) d
JOIN team_xg g ON g.team = d.team AND g.match_date < d.match_date
