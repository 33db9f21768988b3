SELECT actgrp_char, sub_char,
       CASE WHEN duplicates = 0 AND non_duplicates = 0 THEN NULL
            WHEN 100 * duplicates < (SELECT min_percent FROM ${settings}) * non_duplicates
                THEN 'QC ' || 100 * duplicates // non_duplicates || '%'
            WHEN share_a = 1 THEN 'A'
            WHEN share_b = 1 THEN 'B'
            WHEN share_c = 1 THEN 'C'
            WHEN greatest(share_a, share_b, share_c) > 0 THEN 'Mixed'
            WHEN sub_duplicates > 5 AND sub_share_a >= 0.9
                 AND round((sub_share_a + sub_share_b) * sub_qc_count) = sub_qc_count THEN 'B'
            ELSE 'E' END AS group_dql
FROM ${qc_summary}
