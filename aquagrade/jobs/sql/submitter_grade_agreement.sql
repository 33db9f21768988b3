WITH compared AS (
    SELECT sub_id, qc_orig_dql AS claimed, prelim_dql AS assigned
    FROM results JOIN ${preliminary_grades} USING (result_id)
    WHERE claimed IN ('A', 'B', 'C', 'E') AND assigned IN ('A', 'B', 'C', 'E')
), counted AS (
    SELECT sub_id, count(*) AS n_compared, count(*) FILTER (claimed = assigned) AS n_equal,
           count(*) FILTER (claimed < assigned) AS n_claimed_better,
           count(*) FILTER (claimed > assigned) AS n_claimed_worse,
           (count_if(claimed = 'A') * count_if(assigned = 'A')
            + count_if(claimed = 'B') * count_if(assigned = 'B')
            + count_if(claimed = 'C') * count_if(assigned = 'C')
            + count_if(claimed = 'E') * count_if(assigned = 'E')) / (count(*) * count(*)) AS pe
    FROM compared
    GROUP BY sub_id
)
SELECT * EXCLUDE (pe), (n_equal / n_compared - pe) / nullif(1 - pe, 0) AS kappa FROM counted
