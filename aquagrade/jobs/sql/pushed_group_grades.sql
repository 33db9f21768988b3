SELECT result_id, actgrp_char, group_dql, count(*) AS copies
FROM ${member_rows} JOIN ${group_grades} USING (actgrp_char)
GROUP BY result_id, actgrp_char, group_dql
