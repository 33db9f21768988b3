SELECT result_id, standard.prelim_dql, standard.final_dql, fresh.final_dql AS fresh_final_dql,
       (SELECT count(*) FROM ${fresh_flags} f WHERE f.result_id = standard.result_id) AS fresh_flags
FROM ${grade_results_for_review} standard
JOIN ${grade_results_for_review with input_anomalies=fresh_flags} fresh USING (result_id)
