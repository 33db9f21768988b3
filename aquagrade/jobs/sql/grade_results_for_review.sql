SELECT result_id, r.activity_id, r.char_id, start_time, result_value, rslt_qual, storet_qual, unit,
       qc_orig_dql, prec_grade, prelim_dql,
       if(prelim_dql > 'H' OR (prelim_dql < 'C'
              AND anom_amb_99 + anom_wqs + least(anom_sub_95, anom_amb_95) > 0),
          'Anom', prelim_dql) AS final_dql,
       anom_sub_95, anom_amb_99, anom_amb_95, anom_wqs, anom_below_loq, '' AS dql_cmt
FROM ${input_results} r
JOIN ${preliminary_grades} USING (result_id)
JOIN ${anomaly_counts} USING (result_id)
