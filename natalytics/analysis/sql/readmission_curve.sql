WITH followed AS (
    SELECT d.outcome_group, min(e.hosp_admsn_time)::DATE - d.hosp_disch_time::DATE AS returned,
           ifnull(returned, DATE '2024-01-31' - d.hosp_disch_time::DATE) AS last_day
    FROM delivery d
    LEFT JOIN pat_enc e
      ON e.pat_id = d.pat_id AND e.pat_enc_csn_id <> d.csn AND e.adt_pat_class_c IN ('101', '104')
     AND e.adt_patient_stat_c <> 6 AND e.hosp_admsn_time > d.hosp_disch_time AND e.hosp_admsn_time < DATE '2024-02-01'
    WHERE d.recorded_loss IS NOT NULL AND d.hosp_disch_time < DATE '2024-02-01'
    GROUP BY d.csn, d.outcome_group, d.hosp_disch_time
),
per_day AS (
    SELECT outcome_group, day_no, count(*) FILTER (last_day >= day_no) AS at_risk, count(*) FILTER (returned = day_no) AS readmitted
    FROM (SELECT *, unnest(range(43))::INT AS day_no FROM followed) GROUP BY outcome_group, day_no
)
SELECT *, product(if(at_risk = 0, 1, 1 - readmitted / nullif(at_risk, 0))) OVER (PARTITION BY outcome_group ORDER BY day_no)
          AS not_readmitted
FROM per_day
