SELECT DISTINCT result_id, anomaly_type, activity_id, char_id, result_value, unit
FROM results JOIN anomalies USING (result_id)
WHERE rslt_status = 'Preliminary'
  AND anomaly_type IN ('Highest99%AmbientValues', 'Lowest1%AmbientValues',
                       'ViolatesWQStandard', 'ViolatesLessProtectiveWQStandard')
