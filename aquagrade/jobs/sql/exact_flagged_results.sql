-- The distinct counts of flagged results that are estimated by sketches.
SELECT ['type_year', 'type', 'year', 'all'][grouping(anomaly_type, flag_year) + 1] AS grain,
       anomaly_type, flag_year, count(*) AS n_flags, count(DISTINCT result_id) AS n_results
FROM (SELECT *, year(flagged_at) AS flag_year FROM anomalies)
WHERE result_id IS NOT NULL AND anomaly_type IS NOT NULL AND flagged_at IS NOT NULL
GROUP BY CUBE (anomaly_type, flag_year)
