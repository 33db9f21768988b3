WITH marked AS (
    SELECT *, if(rslt_status = 'Final' AND agency_dql IN ('A', 'B'), 1, NULL) AS ambient
    FROM ${routine_measurements}
), ranked AS (
    SELECT result_id, rslt_status, count(ambient) OVER peers AS population,
           population - count(ambient) OVER (peers ORDER BY result_value DESC) AS smaller,
           population - count(ambient) OVER (peers ORDER BY result_value) AS greater
    FROM marked
    WINDOW peers AS (PARTITION BY char_id)
), flags(anomaly_type, is_high, pct) AS (
    VALUES ('Highest99%AmbientValues', true, 99), ('Lowest1%AmbientValues', false, 99),
           ('Highest95%AmbientValues', true, 95), ('Lowest5%AmbientValues', false, 95)
)
SELECT result_id, anomaly_type, population
FROM ranked, flags
WHERE rslt_status = 'Preliminary' AND population > 0
  AND 100 * if(is_high, smaller, greater) >= pct * population
