-- uses: reconcile_matches
WITH picks AS (
    SELECT result,
           CASE least(b365h, b365d, b365a) WHEN b365h THEN 'H' WHEN b365d THEN 'D' ELSE 'A' END
               AS pick
    FROM reconcile_matches
    WHERE b365h > 0 AND b365d > 0 AND b365a > 0
), cells AS (
    SELECT *, (SELECT count(*) FROM picks p WHERE p.result = c.result AND p.pick = c.pick)
                  AS n_matches
    FROM (SELECT result, unnest(['H', 'D', 'A']) AS pick FROM unnest(['H', 'D', 'A']) r(result)) c
)
SELECT *,
       n_matches / nullif(sum(n_matches) OVER (PARTITION BY result), 0) AS share_of_result,
       n_matches / nullif(sum(n_matches) OVER (PARTITION BY pick), 0) AS share_of_pick
FROM cells
