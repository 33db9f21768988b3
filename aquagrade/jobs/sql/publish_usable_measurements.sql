SELECT station_id, start_time::DATE AS sample_date, count(*) AS n_results,
       max(written.agency_dql) AS worst_dql,
       median(result_value) FILTER (char_id = 't') AS v_t,
       median(result_value) FILTER (char_id = 'do') AS v_do,
       median(result_value) FILTER (char_id = 'ph') AS v_ph,
       median(result_value) FILTER (char_id = 'sc') AS v_sc,
       median(result_value) FILTER (char_id = 'tb') AS v_tb,
       median(result_value) FILTER (char_id = 'dos') AS v_dos,
       median(result_value) FILTER (char_id = 'at') AS v_at,
       median(result_value) FILTER (char_id = 'q') AS v_q,
       median(result_value) FILTER (char_id = 'dep') AS v_dep,
       median(result_value) FILTER (char_id = 'sal') AS v_sal,
       median(result_value) FILTER (char_id = 'clr') AS v_clr,
       median(result_value) FILTER (char_id = 'orp') AS v_orp,
       median(result_value) FILTER (char_id = 'stg') AS v_stg,
       median(result_value) FILTER (char_id = 'ec') AS v_ec,
       median(result_value) FILTER (char_id = 'tc') AS v_tc,
       median(result_value) FILTER (char_id = 'ent') AS v_ent,
       median(result_value) FILTER (char_id = 'tp') AS v_tp,
       median(result_value) FILTER (char_id = 'op') AS v_op,
       median(result_value) FILTER (char_id = 'no3') AS v_no3,
       median(result_value) FILTER (char_id = 'nh3') AS v_nh3,
       median(result_value) FILTER (char_id = 'orn') AS v_orn,
       median(result_value) FILTER (char_id = 'tn') AS v_tn,
       median(result_value) FILTER (char_id = 'tss') AS v_tss,
       median(result_value) FILTER (char_id = 'tds') AS v_tds,
       median(result_value) FILTER (char_id = 'bod') AS v_bod,
       median(result_value) FILTER (char_id = 'chl') AS v_chl,
       median(result_value) FILTER (char_id = 'alk') AS v_alk,
       median(result_value) FILTER (char_id = 'hrd') AS v_hrd,
       median(result_value) FILTER (char_id = 'cl') AS v_cl,
       median(result_value) FILTER (char_id = 'so4') AS v_so4,
       median(result_value) FILTER (char_id = 'toc') AS v_toc,
       median(result_value) FILTER (char_id = 'cu') AS v_cu,
       median(result_value) FILTER (char_id = 'zn') AS v_zn,
       median(result_value) FILTER (char_id = 'pb') AS v_pb,
       median(result_value) FILTER (char_id = 'hg') AS v_hg,
       median(result_value) FILTER (char_id = 'cyn') AS v_cyn
FROM ${routine_measurements} JOIN ${write_back_final_grades} written USING (result_id)
WHERE (written.rslt_status = 'Final' OR graded_by != 'kept')
  AND written.agency_dql IN ('A', 'B')
  AND station_id IS NOT NULL AND start_time IS NOT NULL
  AND char_id IN (
      't', 'do', 'ph', 'sc', 'tb', 'dos', 'at', 'q', 'dep', 'sal', 'clr', 'orp', 'stg', 'ec',
      'tc', 'ent', 'tp', 'op', 'no3', 'nh3', 'orn', 'tn', 'tss', 'tds', 'bod', 'chl', 'alk',
      'hrd', 'cl', 'so4', 'toc', 'cu', 'zn', 'pb', 'hg', 'cyn')
GROUP BY station_id, sample_date
