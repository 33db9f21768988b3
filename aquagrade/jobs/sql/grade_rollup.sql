SELECT CASE grouping(char_id, sample_year)
           WHEN 0 THEN 'char_year' WHEN 1 THEN 'char' WHEN 2 THEN 'year' ELSE 'all' END AS grain,
       char_id, sample_year, count(*) AS n_results,
       count(*) FILTER (final_dql = 'A') AS n_a, count(*) FILTER (final_dql = 'B') AS n_b,
       count(*) FILTER (final_dql = 'C') AS n_c, count(*) FILTER (final_dql = 'E') AS n_e,
       count(*) FILTER (final_dql = 'Anom') AS n_anom,
       count(*) FILTER (coalesce(final_dql, '') NOT IN ('A', 'B', 'C', 'E', 'Anom')) AS n_other,
       (n_a + n_b) / n_results AS usable_share
FROM (SELECT *, year(start_time)::INT AS sample_year FROM ${grade_results_for_review})
GROUP BY CUBE (char_id, sample_year)
HAVING count(*) > 0
