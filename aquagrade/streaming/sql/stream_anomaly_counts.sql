SELECT result_id, count(*) AS n_flags, bool_or(anomaly_code IS NULL) AS has_unknown,
       if(has_unknown, 0, count(*) FILTER (anomaly_code = 'submit_95')) AS anom_sub_95,
       if(has_unknown, 0, count(*) FILTER (anomaly_code = 'ambient_99')) AS anom_amb_99,
       if(has_unknown, 0, count(*) FILTER (anomaly_code = 'ambient_95')) AS anom_amb_95,
       if(has_unknown, 0, count(*) FILTER (anomaly_code = 'ViolateWQS')) AS anom_wqs,
       if(has_unknown, 0, count(*) FILTER (anomaly_code = 'BelowLOQ')) AS anom_below_loq
FROM anomalies LEFT JOIN ${anomaly_codes} USING (anomaly_type)
WHERE result_id IS NOT NULL
GROUP BY result_id
