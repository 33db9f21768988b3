SELECT result_id, activity_id, char_id, result_value, rslt_qual, storet_qual, unit, qc_orig_dql,
       prec_grade, rslt_status, change_id AS last_change_id
FROM ${valid_changes}
QUALIFY row_number() OVER (PARTITION BY result_id ORDER BY changed_at DESC, change_id DESC) = 1
    AND change_op <> 'D'
UNION ALL
SELECT result_id, activity_id, char_id, result_value, rslt_qual, storet_qual, unit, qc_orig_dql,
       prec_grade, rslt_status, NULL
FROM results ANTI JOIN ${valid_changes} USING (result_id)
