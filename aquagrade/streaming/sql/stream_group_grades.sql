SELECT actgrp_char, sub_char, duplicates, non_duplicates, group_dql
FROM ${duplicate_coverage} JOIN ${group_grades} USING (actgrp_char, sub_char)
