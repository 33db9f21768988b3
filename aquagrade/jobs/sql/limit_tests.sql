-- Per result to grade and limit flag type: whether that flag is due.
WITH limited AS (
    SELECT result_id, char_id, result_value,
           nullif(COLUMNS('^loq$|_low$|_high$'), 'NaN'::DOUBLE)
    FROM results JOIN char_limits USING (char_id)
    WHERE rslt_status = 'Preliminary' AND isfinite(result_value)
)
SELECT result_id, char_id, result_value,
       unnest(['BelowLOQ', 'OutOfRange', 'OverUpRange', 'ViolatesWQStandard',
               'ViolatesLessProtectiveWQStandard']) AS anomaly_type,
       unnest([result_value < loq, result_value < range_low, result_value > range_high,
               result_value < standard_low OR result_value > standard_high,
               result_value < lenient_low OR result_value > lenient_high]) IS TRUE AS due
FROM limited
