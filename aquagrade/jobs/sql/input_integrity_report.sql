WITH checked(check_name, is_bad) AS (
    SELECT 'result_without_activity',
           NOT EXISTS (FROM activities a WHERE a.activity_id = r.activity_id)
    FROM results r
    UNION ALL SELECT 'result_odd_grade', prec_grade NOT IN ('', 'A', 'B', 'C', 'E') FROM results
    UNION ALL
    SELECT 'result_odd_status', rslt_status <> 'Preliminary'
           AND translate(trim(rslt_status, ' '), 'PRELIMNAY', 'prelimnay') = 'preliminary'
    FROM results
    UNION ALL SELECT 'activity_null_type', activity_type IS NULL FROM activities
    UNION ALL SELECT 'activity_null_time', start_time IS NULL FROM activities
    UNION ALL SELECT 'activity_null_submission', sub_id IS NULL FROM activities
    UNION ALL
    SELECT 'activity_without_group', NOT EXISTS (
        FROM memberships m WHERE m.activity_id = a.activity_id AND group_id IS NOT NULL)
    FROM activities a
    UNION ALL
    SELECT 'membership_without_activity',
           NOT EXISTS (FROM activities a WHERE a.activity_id = m.activity_id)
    FROM memberships m
    UNION ALL
    SELECT 'membership_repeated', row_number() OVER (PARTITION BY activity_id, group_id) > 1
    FROM memberships
    UNION ALL
    SELECT 'anomaly_without_result', NOT EXISTS (FROM results r WHERE r.result_id = f.result_id)
    FROM anomalies f
    UNION ALL
    SELECT 'anomaly_unknown_type', anomaly_code IS NULL
    FROM anomalies LEFT JOIN ${anomaly_codes} USING (anomaly_type)
    UNION ALL
    SELECT 'anomaly_repeated', row_number() OVER (PARTITION BY result_id, anomaly_type) > 1
    FROM anomalies
), checks(check_name) AS (
    VALUES ('result_without_activity'), ('result_odd_grade'), ('result_odd_status'),
           ('activity_null_type'), ('activity_null_time'), ('activity_null_submission'),
           ('activity_without_group'), ('membership_without_activity'), ('membership_repeated'),
           ('anomaly_without_result'), ('anomaly_unknown_type'), ('anomaly_repeated')
)
SELECT checks.check_name, count(*) FILTER (is_bad) AS bad_rows,
       count(checked.check_name) AS table_rows
FROM checks LEFT JOIN checked ON checked.check_name = checks.check_name
GROUP BY checks.check_name
