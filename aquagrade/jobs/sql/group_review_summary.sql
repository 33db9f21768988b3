SELECT *, n_a + n_b + n_c + n_e + n_anom AS n_total, coalesce(n_anom = 0, false) AS is_clean
FROM (
    SELECT group_id, first(sub_id ORDER BY activity_id NULLS LAST, result_id) AS sub_id,
           if(count(final_dql) = count(*), count(*) FILTER (final_dql = 'A'), NULL) AS n_a,
           if(count(final_dql) = count(*), count(*) FILTER (final_dql = 'B'), NULL) AS n_b,
           if(count(final_dql) = count(*), count(*) FILTER (final_dql = 'C'), NULL) AS n_c,
           if(count(final_dql) = count(*), count(*) FILTER (final_dql = 'E'), NULL) AS n_e,
           if(count(final_dql) = count(*), count(*) FILTER (final_dql = 'Anom'), NULL) AS n_anom
    FROM ${final_grades_by_membership}
    GROUP BY group_id
)
