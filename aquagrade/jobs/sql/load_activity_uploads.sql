WITH lines AS (
    SELECT DISTINCT line_id, raw_line FROM activity_uploads
), split AS (
    SELECT *,
           regexp_full_match(raw_line || ',', '(?:(?:"(?:[^"]|"")*"|[^",]*),){5}') AS well_formed,
           list_transform(
               regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
               lambda f: nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), '')) AS fields
    FROM lines
), dated AS (
    SELECT *, regexp_extract(fields[4], '^(\d\d?)/(\d\d?)/(\d{4})', ['m', 'd', 'y']) AS parts,
           try(make_date(nullif(parts['y']::INT, 0), parts['m']::INT, parts['d']::INT)) AS day,
           CASE WHEN raw_line IS NULL OR raw_line = '' THEN 'blank'
                WHEN starts_with(raw_line, 'activity_id,') THEN 'header'
                WHEN NOT well_formed THEN 'malformed'
                WHEN fields[1] IS NULL THEN 'no_id'
                WHEN day IS NULL THEN 'bad_date'
                ELSE 'ok' END AS line_status
    FROM split
), accepted AS (
    SELECT line_id, fields[1] AS activity_id, fields[2] AS sub_id, fields[3] AS activity_type,
           day::TIMESTAMP AS start_time,
           if(regexp_full_match(fields[5], '\d{1,18}'), fields[5], NULL)::BIGINT AS station_id
    FROM dated
    WHERE line_status = 'ok'
)
SELECT line_id, line_status, activity_id, sub_id, activity_type, start_time, station_id
FROM dated LEFT JOIN accepted USING (line_id)
