SELECT actgrp_char, sub_char,
       coalesce(duplicates, 0) AS duplicates, coalesce(non_duplicates, 0) AS non_duplicates,
       coalesce(qc_count, 0) AS qc_count,
       coalesce(share_a, 0) AS share_a, coalesce(share_b, 0) AS share_b,
       coalesce(share_c, 0) AS share_c, coalesce(share_e, 0) AS share_e,
       coalesce(sub_duplicates, 0) AS sub_duplicates, sub_qc_count,
       coalesce(sub_share_a, 0) AS sub_share_a, coalesce(sub_share_b, 0) AS sub_share_b,
       coalesce(sub_share_c, 0) AS sub_share_c, coalesce(sub_share_e, 0) AS sub_share_e
FROM ${duplicate_coverage}
LEFT JOIN ${group_qc_profile} USING (actgrp_char)
LEFT JOIN ${submission_qc_profile} USING (sub_char)
