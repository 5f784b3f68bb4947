-- uses: reconcile_matches
SELECT match_id,
       CASE WHEN b365h > 0 AND b365d > 0 AND b365a > 0 THEN 1 / b365h + 1 / b365d + 1 / b365a END
           AS overround,
       1 / b365h / overround AS p_home, 1 / b365d / overround AS p_draw,
       1 / b365a / overround AS p_away
FROM reconcile_matches
