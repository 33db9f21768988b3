-- Every submission that hands a grade to a result, and so may be named in its explanation.
SELECT DISTINCT m.result_id, m.group_id,
       if(g.sub_char = m.sub_char, NULL, g.sub_id) AS other_submission, group_dql
FROM ${member_rows} m
JOIN (
    SELECT DISTINCT actgrp_char, sub_char, sub_id, group_dql
    FROM ${group_grades} JOIN ${member_rows} USING (actgrp_char, sub_char)
) g USING (actgrp_char)
