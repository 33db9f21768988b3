-- The known flag types and their codes.
SELECT anomaly_code, unnest(anomaly_types) AS anomaly_type
FROM (VALUES
    ('ambient_99', ['Highest99%AmbientValues', 'Lowest1%AmbientValues']),
    ('ambient_95', ['Highest95%AmbientValues', 'Lowest5%AmbientValues']),
    ('submit_95', ['Highest95%SubmValues', 'Lowest5%SubmValues']),
    ('submit_90', ['Highest90%SubmValues', 'Lowest10%SubmValues']),
    ('station_95', ['Highest95%SubmStnValues', 'Lowest5%SubmStnValues']),
    ('outofrange', ['OutOfRange', 'OverUpRange']),
    ('BelowLOQ', ['BelowLOQ']),
    ('ViolateWQS', ['ViolatesWQStandard', 'ViolatesLessProtectiveWQStandard'])
) AS codes(anomaly_code, anomaly_types)
