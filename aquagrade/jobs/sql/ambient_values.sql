-- Per characteristic: the sorted values whose percentiles are estimated.
SELECT char_id, list(result_value ORDER BY result_value) AS ambient
FROM ${routine_measurements}
WHERE rslt_status = 'Final' AND agency_dql IN ('A', 'B')
GROUP BY char_id
