WITH ranked AS (
    SELECT result_id, by_station, count(*) OVER peers AS population,
           rank() OVER (peers ORDER BY result_value) - 1 AS smaller,
           rank() OVER (peers ORDER BY result_value DESC) - 1 AS greater
    FROM ${routine_measurements}, (VALUES (false), (true)) AS scopes(by_station)
    WHERE rslt_status = 'Preliminary' AND sub_id IS NOT NULL
      AND (station_id IS NOT NULL OR NOT by_station)
    WINDOW peers AS (PARTITION BY by_station, sub_id, char_id, if(by_station, station_id, NULL))
), flags(anomaly_type, by_station, is_high, pct) AS (
    VALUES ('Highest95%SubmValues', false, true, 95), ('Lowest5%SubmValues', false, false, 95),
           ('Highest90%SubmValues', false, true, 90), ('Lowest10%SubmValues', false, false, 90),
           ('Highest95%SubmStnValues', true, true, 95), ('Lowest5%SubmStnValues', true, false, 95)
)
SELECT result_id, anomaly_type, population
FROM ranked JOIN flags USING (by_station)
WHERE 100 * if(is_high, smaller, greater) >= pct * population
