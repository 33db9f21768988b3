SELECT result_id, m.activity_id, m.char_id, sub_id, group_id, final_dql
FROM ${member_rows} m JOIN ${grade_results_for_review} USING (result_id)
