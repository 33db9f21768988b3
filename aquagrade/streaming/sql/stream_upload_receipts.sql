SELECT file_name,
       count(*) FILTER (line_status = 'ok') AS n_ok,
       count(*) FILTER (line_status = 'malformed') AS n_malformed,
       count(*) FILTER (line_status = 'no_id') AS n_no_id,
       count(*) FILTER (line_status = 'bad_date') AS n_bad_date,
       count(*) FILTER (line_status IN ('blank', 'header')) AS n_skipped,
       min(start_time) AS first_time, max(start_time) AS last_time
FROM ${load_activity_uploads}
JOIN (SELECT DISTINCT line_id, file_name FROM activity_uploads) USING (line_id)
GROUP BY file_name
