SELECT *, n_a / qc_count AS share_a, n_b / qc_count AS share_b,
       n_c / qc_count AS share_c, n_e / qc_count AS share_e
FROM (
    SELECT actgrp_char, count(*) AS qc_count,
           if(count(prec_grade) = count(*), count(*) FILTER (prec_grade = 'A'), NULL) AS n_a,
           if(count(prec_grade) = count(*), count(*) FILTER (prec_grade = 'B'), NULL) AS n_b,
           if(count(prec_grade) = count(*), count(*) FILTER (prec_grade = 'C'), NULL) AS n_c,
           if(count(prec_grade) = count(*), count(*) FILTER (prec_grade = 'E'), NULL) AS n_e
    FROM ${qc_samples}
    GROUP BY actgrp_char
)
