SELECT actgrp_char, sub_char, d AS duplicates, o AS non_duplicates,
       CASE WHEN 10 * d < o THEN 'QC ' || 100 * d // o || '%' END AS coverage_label,
       CASE WHEN 10 * d < o THEN (o + 9) // 10 - d WHEN d IS NOT NULL THEN 0 END AS shortfall
FROM (
    SELECT actgrp_char, sub_char,
           if(count(activity_type) = count(*),
              count(*) FILTER (activity_type IN ('QFQMR', 'QLQD')), NULL) AS d,
           count(*) - d AS o
    FROM ${member_rows}
    GROUP BY actgrp_char, sub_char
)
