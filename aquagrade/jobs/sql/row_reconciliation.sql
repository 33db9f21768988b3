SELECT to_grade, graded, 100 * to_grade / nullif(graded, 0) AS pct_successful, without_grade
FROM (SELECT count(*) AS to_grade FROM results WHERE rslt_status = 'Preliminary'),
     (SELECT count(*) AS graded, count(*) FILTER (coalesce(final_dql, '') = '') AS without_grade
      FROM ${grade_results_for_review})
