-- All flags that screening the results afresh gives.
SELECT result_id, anomaly_type FROM ${submission_percentile_flags}
UNION SELECT result_id, anomaly_type FROM ${ambient_percentile_flags}
UNION SELECT result_id, anomaly_type FROM ${limit_tests} WHERE due
