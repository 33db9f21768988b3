WITH duplicates AS (
    SELECT sub_char,
           if(count(activity_type) = count(*),
              count(*) FILTER (activity_type IN ('QFQMR', 'QLQD')), NULL) AS sub_duplicates,
           count(*) FILTER (activity_type NOT IN ('FM', 'FMC', 'FMDL', 'LSR')) AS sub_qc_count
    FROM ${member_rows}
    GROUP BY sub_char
), shares AS (
    SELECT sub_char,
           count(*) FILTER (prec_grade = 'A') / count(*) AS sub_share_a,
           count(*) FILTER (prec_grade = 'B') / count(*) AS sub_share_b,
           count(*) FILTER (prec_grade = 'C') / count(*) AS sub_share_c,
           count(*) FILTER (prec_grade = 'E') / count(*) AS sub_share_e
    FROM ${qc_samples}
    GROUP BY sub_char
    HAVING count(prec_grade) = count(*)
)
SELECT * FROM duplicates LEFT JOIN shares USING (sub_char)
