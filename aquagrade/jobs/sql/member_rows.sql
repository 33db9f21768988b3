SELECT r.result_id, r.activity_id, r.char_id, r.prec_grade, a.sub_id, a.activity_type, a.start_time,
       coalesce(m.group_id, 'XXXX') AS group_id,
       coalesce(m.group_id, 'XXXX') || '-' || coalesce(r.char_id, 'NA') AS actgrp_char,
       coalesce(a.sub_id, 'NA') || '-' || coalesce(r.char_id, 'NA') AS sub_char,
       count(*) OVER (PARTITION BY r.result_id) AS group_count
FROM ${input_results} r
LEFT JOIN ${input_activities} a ON a.activity_id = r.activity_id
LEFT JOIN memberships m ON m.activity_id IS NOT DISTINCT FROM r.activity_id
WHERE r.rslt_status = 'Preliminary'
