SELECT row_number() OVER (ORDER BY n_affected DESC, result_id) AS rank_no, *
FROM (
    SELECT f.result_id, f.activity_id, f.sub_id, f.char_id,
           if(f.activity_type IS NULL, 'no_activity_type', 'ungraded_quality_control') AS fault,
           count(DISTINCT actgrp_char) AS n_groups, count(DISTINCT m.result_id) AS n_affected
    FROM ${member_rows} f JOIN ${member_rows} m USING (actgrp_char)
    WHERE f.activity_type IS NULL
       OR (f.activity_type NOT IN ('FM', 'FMC', 'FMDL', 'LSR') AND f.prec_grade IS NULL)
    GROUP BY ALL
)
