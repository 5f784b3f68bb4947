-- uses: player_form
SELECT game_id, team,
       count(*) FILTER (is_starter) AS n_starters, count(*) FILTER (NOT is_starter) AS n_bench,
       avg(form_xg) FILTER (is_starter) AS starter_quality,
       avg(form_xg) FILTER (NOT is_starter) AS bench_quality,
       if(abs(starter_quality - bench_quality) <= 1e-12, 0, starter_quality - bench_quality)
           AS depth_gap
FROM player_form
GROUP BY game_id, team
