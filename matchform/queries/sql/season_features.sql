-- uses: season_results, season_statuses, season_team_rows
SELECT match_id, r.league, r.season, r.match_date, home_team, away_team, result,
       b365h, b365d, b365a, h.xg_for AS home_xg, a.xg_for AS away_xg, h.form - a.form AS xg_diff_5
FROM season_results r
JOIN season_statuses s ON (s.league, s.season) = (r.league, r.season) AND status = 'ok'
JOIN season_team_rows h
  ON (h.league, h.season, h.match_date, h.team) = (r.league, r.season, r.match_date, home_team)
JOIN season_team_rows a
  ON (a.league, a.season, a.match_date, a.team) = (r.league, r.season, r.match_date, away_team)
