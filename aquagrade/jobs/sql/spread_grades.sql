SELECT DISTINCT m.actgrp_char, m.result_id, d.prec_grade AS spread_dql, m.start_time, r.result_value
FROM ${member_rows} m
JOIN ${input_results} r USING (result_id)
JOIN ${duplicate_applicability} d USING (actgrp_char)
WHERE (m.start_time <= d.start_time AND (d.position_no = 1 OR d.applicable_after IS NULL))
   OR m.start_time > d.applicable_after
   OR (m.start_time > d.start_time AND d.is_latest)
