SELECT sub_id, date_trunc('week', start_time)::DATE AS week_start,
       count(*) FILTER (activity_type IN ('QFQMR', 'QLQD')) AS duplicates,
       count(*) - duplicates AS non_duplicates,
       10 * duplicates < non_duplicates AS under_covered,
       count(*) FILTER (loaded_at > start_time + INTERVAL 720 HOURS) AS n_late
FROM activities
WHERE start_time IS NOT NULL AND activity_type IS NOT NULL
GROUP BY sub_id, week_start
