WITH scientific AS (
    SELECT *, string_split(printf('%.14e', abs(result_value)), 'e') AS parts,
           replace(parts[1], '.', '') AS digits, parts[2]::INT + 1 AS point,
           repeat('0', 1 - point) || digits || repeat('0', point - 15) AS padded,
           padded[:greatest(point, 1)] || '.' || padded[greatest(point, 1) + 1:] AS fixed
    FROM ${grade_results_for_review}
), texts AS (
    SELECT *,
           list_transform(
               [result_id, activity_id, char_id, rslt_qual, storet_qual, unit, qc_orig_dql,
                prec_grade, prelim_dql, final_dql, dql_cmt],
               lambda x: coalesce('"' || replace(x, '"', '""') || '"', 'NA')) AS quoted,
           CASE WHEN result_value IS NULL OR isnan(result_value) THEN 'NA'
                ELSE if(result_value < 0, '-', '')
                     || if(isinf(result_value), 'Inf', rtrim(rtrim(fixed, '0'), '.')) END AS number
    FROM scientific
)
SELECT result_id,
       concat_ws(',', array_to_string(quoted[1:3], ','),
                 coalesce(strftime(start_time, '%Y-%m-%d %H:%M:%S'), 'NA'), number,
                 array_to_string(quoted[4:10], ','),
                 anom_sub_95, anom_amb_99, anom_amb_95, anom_wqs, anom_below_loq,
                 quoted[11]) AS csv_line
FROM texts
