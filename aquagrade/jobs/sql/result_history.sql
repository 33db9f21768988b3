WITH states AS (
    SELECT result_id, changed_at, change_id, change_op = 'D' AS deleted,
           if(deleted, NULL, result_value) AS result_value,
           if(deleted, NULL, prec_grade) AS prec_grade,
           if(deleted, NULL, rslt_status) AS rslt_status
    FROM ${valid_changes}
    UNION ALL
    SELECT result_id, NULL, NULL, false, result_value, prec_grade, rslt_status
    FROM results SEMI JOIN ${valid_changes} USING (result_id)
), versions AS (
    SELECT * FROM states
    WINDOW w AS (PARTITION BY result_id ORDER BY changed_at NULLS FIRST, change_id)
    QUALIFY deleted IS DISTINCT FROM lag(deleted) OVER w
         OR result_value IS DISTINCT FROM lag(result_value) OVER w
         OR prec_grade IS DISTINCT FROM lag(prec_grade) OVER w
         OR rslt_status IS DISTINCT FROM lag(rslt_status) OVER w
)
SELECT result_id, row_number() OVER v AS version_no, changed_at AS valid_from,
       lead(changed_at) OVER v AS valid_to, deleted, result_value, prec_grade, rslt_status
FROM versions
WINDOW v AS (PARTITION BY result_id ORDER BY changed_at NULLS FIRST, change_id)
