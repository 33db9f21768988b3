SELECT actgrp_char, activity_id, result_id, start_time, prec_grade,
       activity_type IN ('QFQMR', 'QLQD') AS is_duplicate, count(*) AS copies
FROM ${member_rows} JOIN ${group_grades} USING (actgrp_char)
WHERE group_dql = 'Mixed'
GROUP BY ALL
