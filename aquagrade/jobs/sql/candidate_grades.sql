WITH pending AS (
    SELECT result_id, nullif(prec_grade, '') AS own
    FROM ${input_results}
    WHERE rslt_status = 'Preliminary'
)
SELECT result_id, own AS candidate_dql, 'own' AS basis FROM pending WHERE own IS NOT NULL
UNION
SELECT result_id, spread_dql, 'spread'
FROM pending JOIN ${spread_grades} USING (result_id)
WHERE own IS NULL
UNION
SELECT result_id, group_dql, 'group'
FROM pending JOIN ${pushed_group_grades} USING (result_id)
WHERE own IS NULL AND result_id NOT IN (SELECT result_id FROM ${spread_grades})
