WITH runs AS (
    SELECT 5 AS min_percent, *
    FROM ${grade_results_for_review with settings=SELECT 5 AS min_percent, false AS chronological}
    UNION ALL SELECT 10, * FROM ${grade_results_for_review}
    UNION ALL SELECT 15, *
    FROM ${grade_results_for_review with settings=SELECT 15 AS min_percent, false AS chronological}
    UNION ALL SELECT 20, *
    FROM ${grade_results_for_review with settings=SELECT 20 AS min_percent, false AS chronological}
    UNION ALL SELECT 25, *
    FROM ${grade_results_for_review with settings=SELECT 25 AS min_percent, false AS chronological}
)
SELECT min_percent, runs.final_dql, count(*) AS n_results,
       count(*) FILTER (runs.final_dql IS DISTINCT FROM standard.final_dql) AS n_moved
FROM runs JOIN ${grade_results_for_review} standard USING (result_id)
GROUP BY min_percent, runs.final_dql
