SELECT result_id, group_count, p.basis, count(*) AS n_candidates, min(candidate_dql) AS best_dql,
       max(candidate_dql) AS worst_dql, prelim_dql,
       coalesce(prelim_dql < max(candidate_dql), false) AS lenient
FROM ${candidate_grades} JOIN ${preliminary_grades} p USING (result_id)
GROUP BY result_id, group_count, p.basis, prelim_dql
HAVING count(*) > 1
