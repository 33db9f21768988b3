SELECT result_id, standard.final_dql,
       (SELECT count(*) FROM ${classified_anomalies} c
        WHERE c.result_id = standard.result_id
          AND flagged AND anomaly_code IS NULL) AS unknown_flags,
       cleaned.anom_sub_95, cleaned.anom_amb_99, cleaned.anom_amb_95, cleaned.anom_wqs
FROM ${grade_results_for_review} standard
JOIN ${grade_results_for_review with input_anomalies=known_anomalies} cleaned USING (result_id)
WHERE cleaned.final_dql = 'Anom' AND standard.final_dql IS DISTINCT FROM 'Anom'
