WITH scheduled AS (SELECT DISTINCT unnest([home_team, away_team]) AS name FROM xg_schedule)
SELECT team, replace(replace(lower(team), ' ', '_'), '''', '') AS slug,
       (SELECT count(*) FROM team_aliases WHERE canonical_name = team) AS n_aliases,
       EXISTS (FROM scheduled WHERE name = team) AS in_schedule,
       count(*) OVER (PARTITION BY slug) AS n_same_slug
FROM (SELECT canonical_name AS team FROM team_aliases UNION SELECT name FROM scheduled)
WHERE team IS NOT NULL
