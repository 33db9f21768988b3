SELECT r.result_id, a.result_id IS NOT NULL AS flagged, a.anomaly_type, c.anomaly_code
FROM ${input_results} r
LEFT JOIN ${input_anomalies} a ON a.result_id = r.result_id
LEFT JOIN ${anomaly_codes} c ON c.anomaly_type = a.anomaly_type
WHERE r.rslt_status = 'Preliminary'
