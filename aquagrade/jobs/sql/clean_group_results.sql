SELECT group_id, result_id, m.activity_id, m.char_id, sub_id, m.start_time, result_value, unit,
       final_dql
FROM ${member_rows} m JOIN ${grade_results_for_review} USING (result_id)
QUALIFY NOT bool_or(coalesce(final_dql, 'Anom') = 'Anom') OVER (PARTITION BY group_id)
