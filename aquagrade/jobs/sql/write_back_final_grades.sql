SELECT result_id, rslt_status,
       CASE graded_by WHEN 'reviewer' THEN reviewed_dql WHEN 'rules' THEN final_dql
                      ELSE agency_dql END AS agency_dql,
       graded_by
FROM (
    SELECT result_id, rslt_status, agency_dql, reviewed_dql, final_dql,
           CASE WHEN rslt_status = 'Preliminary' AND reviewed_dql IS NOT NULL THEN 'reviewer'
                WHEN final_dql IN ('A', 'B', 'C', 'E') THEN 'rules'
                ELSE 'kept' END AS graded_by
    FROM results
    LEFT JOIN ${load_review_returns} USING (result_id)
    LEFT JOIN ${grade_results_for_review} USING (result_id)
)
