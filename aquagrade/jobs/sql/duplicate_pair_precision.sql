WITH measured AS (
    SELECT *, start_time::DATE AS day
    FROM results JOIN activities USING (activity_id) JOIN char_limits USING (char_id)
    WHERE isfinite(result_value)
), pairs AS (
    SELECT d.result_id, s.result_id AS sample_result_id, d.prec_grade,
           nullif(d.limit_a, 'NaN'::DOUBLE) AS limit_a, nullif(d.limit_b, 'NaN'::DOUBLE) AS limit_b,
           CASE WHEN d.precision_kind = 'abs' THEN abs(d.result_value - s.result_value)
                WHEN d.result_value = 0 AND s.result_value = 0 THEN 0
                ELSE 200 * abs(d.result_value - s.result_value)
                     / (abs(d.result_value) + abs(s.result_value)) END AS difference
    FROM measured d JOIN measured s USING (sub_id, station_id, char_id, day)
    WHERE (d.activity_type = 'QFQMR' AND s.activity_type IN ('FM', 'FMC', 'FMDL'))
       OR (d.activity_type = 'QLQD' AND s.activity_type = 'LSR')
    QUALIFY row_number() OVER (
        PARTITION BY d.result_id
        ORDER BY abs(epoch_us(d.start_time) - epoch_us(s.start_time)), s.result_id) = 1
)
SELECT result_id, sample_result_id, difference,
       CASE WHEN difference <= limit_a + 1e-9 THEN 'A' WHEN difference <= limit_b + 1e-9 THEN 'B'
            ELSE 'C' END AS computed_grade,
       (prec_grade = computed_grade OR (prec_grade = 'E' AND computed_grade = 'C')) IS TRUE
           AS agrees
FROM pairs
