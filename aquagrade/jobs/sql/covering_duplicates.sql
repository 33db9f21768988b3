-- Every duplicate that spreads its grade to a result, and so may be named in its explanation.
SELECT DISTINCT m.result_id, group_id, d.result_id AS duplicate, d.prec_grade
FROM ${member_rows} m JOIN ${duplicate_applicability} d USING (actgrp_char)
WHERE (m.start_time <= d.start_time AND (position_no = 1 OR applicable_after IS NULL))
   OR m.start_time > applicable_after
   OR (m.start_time > d.start_time AND is_latest)
