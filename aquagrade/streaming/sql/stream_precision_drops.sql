SELECT *, lag(start_time) OVER w AS previous_time, lag(worst_grade) OVER w AS previous_grade
FROM (
    SELECT sub_id, char_id, start_time, max(prec_grade) AS worst_grade
    FROM results JOIN activities USING (activity_id)
    WHERE rslt_status = 'Preliminary' AND prec_grade IN ('A', 'B', 'C', 'E')
      AND activity_type IN ('QFQMR', 'QLQD')
      AND char_id IS NOT NULL AND sub_id IS NOT NULL AND start_time IS NOT NULL
    GROUP BY sub_id, char_id, start_time
)
WINDOW w AS (PARTITION BY sub_id, char_id ORDER BY start_time)
QUALIFY worst_grade > previous_grade
