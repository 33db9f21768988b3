SELECT result_id,
       count(*) FILTER (all_known AND anomaly_code = 'submit_95') AS anom_sub_95,
       count(*) FILTER (all_known AND anomaly_code = 'ambient_99') AS anom_amb_99,
       count(*) FILTER (all_known AND anomaly_code = 'ambient_95') AS anom_amb_95,
       count(*) FILTER (all_known AND anomaly_code = 'ViolateWQS') AS anom_wqs,
       count(*) FILTER (all_known AND anomaly_code = 'BelowLOQ') AS anom_below_loq
FROM (
    SELECT *, bool_and(anomaly_code IS NOT NULL) OVER (PARTITION BY result_id) AS all_known
    FROM ${classified_anomalies}
)
GROUP BY result_id
