WITH winners AS (
    SELECT activity_id, sub_id, activity_type, start_time, station_id, received_at AS loaded_at
    FROM ${load_activity_uploads} JOIN activity_uploads USING (line_id)
    WHERE line_status = 'ok'
    QUALIFY row_number() OVER (PARTITION BY activity_id ORDER BY received_at DESC, line_id DESC) = 1
)
SELECT *, if(activity_id IN (SELECT activity_id FROM activities), 'updated', 'inserted') AS outcome
FROM winners
UNION ALL BY NAME
SELECT *, 'kept' AS outcome FROM activities ANTI JOIN winners USING (activity_id)
