SELECT actgrp_char,
       row_number() OVER (
           PARTITION BY actgrp_char
           ORDER BY if(chronological, start_time, NULL) NULLS LAST, activity_id, result_id
       ) AS position_no,
       result_id, start_time, prec_grade,
       if(bool_or(start_time IS NULL) OVER whole, NULL, max(start_time) OVER whole) AS latest_time,
       start_time = latest_time AS is_latest,
       max(prec_grade) OVER (PARTITION BY actgrp_char, start_time) AS worst_same_time
FROM ${member_rows} JOIN ${group_grades} USING (actgrp_char), ${settings}
WHERE group_dql = 'Mixed' AND activity_type IN ('QFQMR', 'QLQD')
WINDOW whole AS (PARTITION BY actgrp_char)
