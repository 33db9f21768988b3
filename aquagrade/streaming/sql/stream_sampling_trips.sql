WITH gaps AS (
    SELECT *, start_time > lag(start_time) OVER (PARTITION BY sub_id ORDER BY start_time)
                           + INTERVAL 12 HOURS AS opens_trip
    FROM activities
    WHERE sub_id IS NOT NULL AND start_time IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (opens_trip) OVER (PARTITION BY sub_id ORDER BY start_time) AS trip_no
    FROM gaps
)
SELECT sub_id, min(start_time) AS trip_start, max(start_time) AS trip_end, count(*) AS n_activities,
       count(*) FILTER (activity_type IN ('QFQMR', 'QLQD')) AS duplicates,
       count(DISTINCT station_id) AS n_stations
FROM numbered
GROUP BY sub_id, trip_no
