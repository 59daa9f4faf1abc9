WITH newest AS (
    SELECT d.csn, d.pat_id, flo_meas_id, meas_value, num, date_diff('month', entry_time, hosp_admsn_time) <= 1 AS recent
    FROM delivery d JOIN chart c USING (pat_id)
    WHERE flo_meas_id IN ('11', '14', '301070') AND entry_time < hosp_admsn_time
    QUALIFY row_number() OVER (PARTITION BY d.csn, flo_meas_id ORDER BY entry_time DESC, fsd_id DESC, line_no DESC) = 1
)
SELECT csn, pat_id, max(meas_value) FILTER (flo_meas_id = '11') AS first_height,
       max(round(num)::DOUBLE * 0.0283495) FILTER (flo_meas_id = '14' AND recent) AS first_weight,
       max(meas_value) FILTER (flo_meas_id = '301070' AND recent) AS first_bmi
FROM newest GROUP BY csn, pat_id
