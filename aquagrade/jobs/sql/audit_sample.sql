SELECT result_id, char_id, final_dql, count(*) OVER stratum AS stratum_size,
       row_number() OVER (stratum ORDER BY sha256(result_id), result_id) AS draw_no
FROM ${grade_results_for_review}
WHERE final_dql IN ('A', 'B', 'C', 'E')
WINDOW stratum AS (PARTITION BY char_id, final_dql)
QUALIFY draw_no <= ceil(stratum_size / 50)
