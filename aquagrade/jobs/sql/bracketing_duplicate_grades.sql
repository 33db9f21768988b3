WITH mixed AS (
    SELECT * FROM ${member_rows}
    WHERE actgrp_char IN (SELECT actgrp_char FROM ${group_grades} WHERE group_dql = 'Mixed')
), checks AS (
    SELECT actgrp_char, start_time AS check_time, max(prec_grade) AS grade
    FROM mixed
    WHERE activity_type IN ('QFQMR', 'QLQD') AND prec_grade IN ('A', 'B', 'C', 'E')
    GROUP BY actgrp_char, start_time
)
SELECT actgrp_char, result_id,
       max(check_time) FILTER (check_time <= start_time) AS before_time,
       arg_max(grade, check_time) FILTER (check_time <= start_time) AS before_dql,
       min(check_time) FILTER (check_time >= start_time) AS after_time,
       arg_min(grade, check_time) FILTER (check_time >= start_time) AS after_dql,
       greatest(before_dql, after_dql) AS bracket_dql
FROM mixed LEFT JOIN checks USING (actgrp_char)
WHERE coalesce(prec_grade, '') = ''
GROUP BY actgrp_char, result_id
