SELECT result_id, sub_id,
       row_number() OVER (PARTITION BY sub_id ORDER BY g.start_time NULLS LAST, result_id)
           AS queue_no,
       g.start_time, prelim_dql,
       CASE WHEN starts_with(prelim_dql, 'QC ') THEN 'low_coverage'
            WHEN prelim_dql = 'Mixed' THEN 'unresolved_mixed'
            WHEN prelim_dql > 'H' THEN 'odd_grade'
            WHEN anom_amb_99 > 0 THEN 'ambient_99'
            WHEN anom_sub_95 > 0 AND anom_amb_95 > 0 THEN 'submission_and_ambient_95'
            ELSE 'standard' END AS reason
FROM ${grade_results_for_review} g
ANTI JOIN ${load_review_returns} USING (result_id)
LEFT JOIN activities USING (activity_id)
WHERE final_dql = 'Anom'
