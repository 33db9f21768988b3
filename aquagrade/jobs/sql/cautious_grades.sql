WITH offers AS (
    SELECT result_id, prec_grade,
           if(group_dql = 'Mixed', coalesce(bracket_dql, group_dql), group_dql) AS offer
    FROM ${member_rows}
    JOIN ${group_grades} USING (actgrp_char, sub_char)
    LEFT JOIN ${bracketing_duplicate_grades} USING (actgrp_char, result_id)
)
SELECT result_id, prelim_dql,
       coalesce(nullif(prec_grade, ''), max(offer) FILTER (offer <> 'E'), max(offer))
           AS cautious_dql,
       prelim_dql IS DISTINCT FROM cautious_dql AS differs
FROM ${preliminary_grades} JOIN offers USING (result_id)
GROUP BY result_id, prelim_dql, prec_grade
