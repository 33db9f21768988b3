SELECT actgrp_char, count(*) AS n_cells, count(DISTINCT [group_dql]) AS n_grades,
       count(*) FILTER (group_dql = 'Mixed') AS n_mixed,
       count(*) FILTER (group_dql IS NULL) AS n_ungraded,
       min(group_dql) AS best_grade, max(group_dql) AS worst_grade,
       (SELECT count(DISTINCT result_id) FROM ${member_rows} m
        WHERE m.actgrp_char = g.actgrp_char) AS n_results
FROM ${group_grades} g
GROUP BY actgrp_char
HAVING count(*) > 1
