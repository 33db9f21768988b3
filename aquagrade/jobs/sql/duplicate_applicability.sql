SELECT actgrp_char, position_no, result_id, start_time, prec_grade, is_latest,
       CASE WHEN position_no = 1 THEN if(prec_grade > lead(prec_grade) OVER w, start_time, NULL)
            WHEN prec_grade > lag(prec_grade) OVER w THEN lag(start_time) OVER w
            WHEN lead(position_no) OVER w IS NULL THEN NULL
            WHEN prec_grade > lead(prec_grade) OVER w THEN start_time
            WHEN latest_time IS NULL THEN NULL
            WHEN is_latest THEN start_time
            ELSE start_time + INTERVAL 100 SECONDS END AS applicable_after
FROM ${duplicate_timeline}
WINDOW w AS (PARTITION BY actgrp_char ORDER BY position_no)
