-- uses: reconcile_matches, implied_probabilities, temporal_holdout
WITH decided AS (
    SELECT h.*, result, p_home, p_draw, p_away
    FROM reconcile_matches
    JOIN implied_probabilities USING (match_id)
    JOIN temporal_holdout h USING (match_id)
    WHERE result IN ('H', 'D', 'A')
), forecasts AS (
    SELECT *, [(result = 'H')::INT, (result = 'D')::INT, (result = 'A')::INT] AS happened,
           unnest(['bookmaker', 'frequency', 'uniform']) AS forecaster,
           unnest([
               [p_home, p_draw, p_away],
               (SELECT [avg((result = 'H')::INT), avg((result = 'D')::INT),
                        avg((result = 'A')::INT)]
                FROM decided WHERE split = 'train'),
               [1 / 3, 1 / 3, 1 / 3]
           ]) AS p
    FROM decided
    WHERE p_home IS NOT NULL
)
SELECT forecaster, league, season, split, season_split,
       -ln(greatest(p[list_position(happened, 1)], 1e-15)) AS log_loss,
       (p[1] - happened[1]) ^ 2 + (p[2] - happened[2]) ^ 2 + (p[3] - happened[3]) ^ 2 AS brier,
       happened[list_position(p, list_max(p))] AS hit,
       EXISTS (FROM decided WHERE split = 'train') AS has_training
FROM forecasts
