SELECT result_id, standard.prelim_dql, standard.final_dql,
       timed.prelim_dql AS chrono_prelim_dql, timed.final_dql AS chrono_final_dql
FROM ${grade_results_for_review} standard
JOIN ${grade_results_for_review with settings=SELECT 10 AS min_percent, true AS chronological} timed
    USING (result_id)
WHERE standard.prelim_dql IS DISTINCT FROM timed.prelim_dql
