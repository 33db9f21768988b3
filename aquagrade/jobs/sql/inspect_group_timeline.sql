SELECT t.result_id, t.start_time, t.prec_grade, t.is_latest, applicable_after, latest_time,
       worst_same_time, position_no
FROM ${duplicate_timeline} t JOIN ${duplicate_applicability} USING (actgrp_char, position_no)
WHERE actgrp_char = (
    SELECT actgrp_char FROM ${duplicate_timeline}
    GROUP BY actgrp_char ORDER BY count(*) DESC, actgrp_char LIMIT 1
)
