SELECT result_id, anomaly_type, if(due, 'missing', 'unfounded') AS finding, char_id, result_value
FROM ${limit_tests} t
WHERE due <> EXISTS (
    FROM anomalies a WHERE a.result_id = t.result_id AND a.anomaly_type = t.anomaly_type)
