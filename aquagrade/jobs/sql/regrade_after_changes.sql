SELECT coalesce(o.result_id, n.result_id) AS result_id,
       CASE WHEN o.result_id IS NULL THEN 'added' WHEN n.result_id IS NULL THEN 'removed'
            ELSE 'regraded' END AS outcome,
       o.prelim_dql AS old_prelim_dql, o.final_dql AS old_final_dql,
       n.prelim_dql AS new_prelim_dql, n.final_dql AS new_final_dql,
       coalesce(o.result_id, n.result_id) IN (SELECT result_id FROM ${valid_changes}) AS edited
FROM ${grade_results_for_review} o
FULL JOIN ${grade_results_for_review with input_results=apply_result_changes} n
    ON n.result_id = o.result_id
WHERE o.result_id IS DISTINCT FROM n.result_id
   OR o.prelim_dql IS DISTINCT FROM n.prelim_dql
   OR o.final_dql IS DISTINCT FROM n.final_dql
