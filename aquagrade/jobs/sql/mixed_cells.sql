SELECT actgrp_char, sub_char, count(*) AS n_rows,
       count(*) FILTER (activity_type IN ('QFQMR', 'QLQD')) AS duplicates,
       min(prec_grade) FILTER (activity_type IN ('QFQMR', 'QLQD')) AS best_grade,
       max(prec_grade) FILTER (activity_type IN ('QFQMR', 'QLQD')) AS worst_grade,
       min(start_time) AS first_time, max(start_time) AS last_time
FROM ${member_rows} JOIN ${group_grades} USING (actgrp_char, sub_char)
WHERE group_dql = 'Mixed'
GROUP BY actgrp_char, sub_char
