-- uses: load_appearances
WITH starters AS (
    UNPIVOT (FROM load_appearances WHERE is_starter)
    ON xg, progressive_passes, pressures, defensive_actions INTO NAME statistic VALUE amount
)
SELECT league, statistic, count(*) AS n_pairs,
       CASE WHEN min(a.amount) < max(a.amount) THEN corr(a.amount, b.amount) END AS correlation
FROM starters a JOIN starters b USING (league, game_id, team, statistic)
WHERE a.player_id <> b.player_id
GROUP BY league, statistic
