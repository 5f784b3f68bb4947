-- uses: upsert_schedule
WITH played AS (
    SELECT *
    FROM upsert_schedule
    WHERE is_result AND kickoff IS NOT NULL AND home_team <> away_team
      AND home_xg IS NOT NULL AND away_xg IS NOT NULL
)
SELECT game_id, league, season, match_date, home_team AS team, away_team AS opponent,
       true AS is_home, home_xg AS xg_for, away_xg AS xg_against
FROM played
UNION ALL
SELECT game_id, league, season, match_date, away_team, home_team, false, away_xg, home_xg
FROM played
