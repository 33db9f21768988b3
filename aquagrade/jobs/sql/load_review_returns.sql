SELECT result_id, return_id, reviewer_id, decided_at, grade AS reviewed_dql, dql_cmt,
       count(*) OVER (PARTITION BY result_id) AS verdicts
FROM (SELECT DISTINCT *, upper(trim(reviewed_dql, ' ')) AS grade FROM review_returns)
WHERE grade IN ('A', 'B', 'C', 'E') AND decided_at IS NOT NULL
  AND result_id IN (SELECT result_id FROM results)
QUALIFY row_number() OVER (PARTITION BY result_id ORDER BY decided_at DESC, return_id DESC) = 1
