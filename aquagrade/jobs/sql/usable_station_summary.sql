SELECT station_id, char_id, year(start_time)::INT AS sample_year, count(*) AS n_results,
       min(result_value) AS min_value, median(result_value) AS median_value,
       max(result_value) AS max_value,
       count(*) FILTER (result_value < nullif(standard_low, 'NaN'::DOUBLE)
                        OR result_value > standard_high) AS exceedances
FROM ${routine_measurements} JOIN char_limits USING (char_id)
WHERE station_id IS NOT NULL AND start_time IS NOT NULL
  AND ((rslt_status = 'Final' AND agency_dql IN ('A', 'B'))
       OR result_id IN (
           SELECT result_id FROM ${grade_results_for_review} WHERE final_dql IN ('A', 'B')))
GROUP BY station_id, char_id, sample_year
