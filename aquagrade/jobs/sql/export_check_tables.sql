SELECT 'pushed_group_grades' AS table_name, count(*) AS row_count FROM ${pushed_group_grades}
UNION ALL SELECT 'duplicate_timeline', count(*) FROM ${duplicate_timeline}
UNION ALL SELECT 'duplicate_applicability', count(*) FROM ${duplicate_applicability}
UNION ALL SELECT 'spread_grades', count(*) FROM ${spread_grades}
UNION ALL SELECT 'candidate_grades', count(*) FROM ${candidate_grades}
UNION ALL SELECT 'preliminary_grades', count(*) FROM ${preliminary_grades}
UNION ALL SELECT 'collapsed_grades', count(*) FROM ${preliminary_grades}
UNION ALL SELECT 'submission_review_rate', count(*) FROM ${submission_review_rate}
UNION ALL SELECT 'clean_group_results', count(*) FROM ${clean_group_results}
