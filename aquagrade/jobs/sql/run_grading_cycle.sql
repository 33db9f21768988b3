WITH verdicts AS (
    SELECT result_id, decided_at, upper(trim(reviewed_dql, ' ')) AS verdict
    FROM review_returns
    WHERE verdict IN ('A', 'B', 'C', 'E') AND decided_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY result_id ORDER BY decided_at DESC, return_id DESC) = 1
), last_changes AS (
    SELECT result_id, max(changed_at) AS changed_at FROM ${valid_changes} GROUP BY result_id
)
SELECT result_id, sub_id, prelim_dql, final_dql,
       CASE WHEN changed_at > decided_at THEN 'reopened'
            WHEN verdict IS NOT NULL THEN 'reviewer'
            WHEN final_dql IN ('A', 'B', 'C', 'E') THEN 'rules'
            ELSE 'pending' END AS outcome,
       CASE outcome WHEN 'reviewer' THEN verdict WHEN 'rules' THEN final_dql END AS released_dql
FROM ${stream_review_table with input_activities=upsert_activities}
LEFT JOIN (SELECT activity_id, sub_id FROM ${upsert_activities}) USING (activity_id)
LEFT JOIN verdicts USING (result_id)
LEFT JOIN last_changes USING (result_id)
