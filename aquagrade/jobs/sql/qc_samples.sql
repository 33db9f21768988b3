SELECT result_id, m.char_id, sub_id, group_id, actgrp_char, activity_type, m.activity_id,
       start_time, m.prec_grade, qc_orig_dql, sub_char, storet_qual,
       activity_type IN ('QFQMR', 'QLQD') AS is_duplicate
FROM ${member_rows} m JOIN ${input_results} USING (result_id)
WHERE activity_type NOT IN ('FM', 'FMC', 'FMDL', 'LSR')
