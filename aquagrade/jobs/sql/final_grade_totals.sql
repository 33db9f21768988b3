SELECT final_dql, count(*) AS n_results FROM ${grade_results_for_review} GROUP BY final_dql
