SELECT r.*, sub_id, activity_type, start_time, station_id
FROM results r LEFT JOIN activities a ON a.activity_id = r.activity_id
WHERE rslt_status = 'Preliminary'
