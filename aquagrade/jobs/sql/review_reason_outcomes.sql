SELECT CASE WHEN starts_with(prelim_dql, 'QC ') THEN 'low_coverage'
            WHEN prelim_dql = 'Mixed' THEN 'unresolved_mixed'
            WHEN prelim_dql > 'H' THEN 'odd_grade'
            WHEN prelim_dql IS NULL OR prelim_dql >= 'C' THEN 'none'
            WHEN anom_amb_99 > 0 THEN 'ambient_99'
            WHEN anom_sub_95 > 0 AND anom_amb_95 > 0 THEN 'submission_and_ambient_95'
            WHEN anom_wqs > 0 THEN 'standard'
            ELSE 'none' END AS reason,
       count(*) AS n_results, count(reviewed_dql) AS n_verdicts,
       count(*) FILTER (reviewed_dql = prelim_dql) AS n_confirmed,
       count(*) FILTER (reviewed_dql IN ('C', 'E')) AS n_poor,
       n_poor / nullif(n_verdicts, 0) AS poor_share
FROM ${grade_results_for_review} LEFT JOIN ${load_review_returns} USING (result_id)
GROUP BY reason
