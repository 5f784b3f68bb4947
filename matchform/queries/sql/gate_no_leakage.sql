-- uses: team_xg, team_form
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY team ORDER BY match_date, game_id) AS row_no
    FROM team_xg
)
SELECT r.game_id, r.team, r.match_date,
       (count(*) FILTER (w.match_date = r.match_date))::INT AS n_leaking,
       avg(w.xg_for - w.xg_against) AS leaky_form, f.xg_diff_roll AS safe_form
FROM numbered r
JOIN numbered w ON w.team = r.team AND w.row_no BETWEEN r.row_no - 5 AND r.row_no - 1
JOIN team_form f ON f.team = r.team AND f.match_date = r.match_date
GROUP BY r.game_id, r.team, r.match_date, f.xg_diff_roll
HAVING n_leaking > 0
