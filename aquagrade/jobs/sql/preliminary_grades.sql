WITH pending AS (
    SELECT DISTINCT result_id, activity_id, char_id, sub_id, start_time, group_count
    FROM ${member_rows}
), candidates AS (
    SELECT result_id, basis, list(candidate_dql ORDER BY candidate_dql) AS grades,
           bool_or(candidate_dql IS NULL) AS has_null
    FROM ${candidate_grades}
    GROUP BY result_id, basis
), received AS (
    SELECT result_id, list(group_dql ORDER BY group_dql) AS with_repeats
    FROM ${member_rows} JOIN ${group_grades} USING (actgrp_char)
    WHERE group_count > 1
    GROUP BY result_id
)
SELECT pending.*,
       CASE WHEN has_null THEN NULL
            WHEN len(grades) = 1 THEN grades[1]
            WHEN group_count = 1 THEN grades[-2]
            WHEN basis = 'spread' THEN grades[1]
            ELSE with_repeats[group_count - 1] END AS prelim_dql,
       basis
FROM pending JOIN candidates USING (result_id) LEFT JOIN received USING (result_id)
