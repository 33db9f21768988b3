SELECT row_number() OVER (
           ORDER BY start_time NULLS LAST, activity_id NULLS LAST, result_id,
                    candidate_dql NULLS LAST) AS row_no,
       result_id, activity_id, start_time, result_value, candidate_dql
FROM ${candidate_grades} JOIN results USING (result_id) LEFT JOIN activities USING (activity_id)
WHERE regexp_matches(result_id, '0050-') AND char_id = 'ec'
