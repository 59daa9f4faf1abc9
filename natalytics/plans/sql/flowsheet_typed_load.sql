WITH checked AS (
    SELECT load_time::DATE AS load_date, csn,
           CASE WHEN row_number() OVER (PARTITION BY fsd_id, line_no) > 1 THEN 'repeat'
                WHEN csn IS NULL OR flo_meas_id IS NULL OR meas_value IS NULL OR entry_time IS NULL THEN 'missing_field'
                WHEN csn NOT IN (SELECT pat_enc_csn_id FROM pat_enc) THEN 'unknown_encounter'
                WHEN flo_meas_id = '5' AND (systolic IS NULL OR diastolic IS NULL) THEN 'bad_pressure'
                WHEN (is_loss OR flo_meas_id IN ('6', '8', '9', '10', '14', '301240', '25204', '1020001201'))
                     AND num IS NULL THEN 'bad_number'
                ELSE 'loaded' END AS outcome
    FROM chart
)
SELECT load_date, outcome, count(*) AS row_count, count(DISTINCT csn) AS encounters
FROM checked GROUP BY load_date, outcome
