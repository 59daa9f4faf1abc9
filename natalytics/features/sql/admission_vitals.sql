WITH reading AS (
    SELECT csn, entry_time, fsd_id, line_no, flo_meas_id AS item, meas_value AS said, num FROM chart
    WHERE flo_meas_id IN ('11', '14', '301070', '8', '301240', '9', '10', '6',
                          '12012', '12301', '12302', '12303', '12305', '304005151', '7922')
    UNION ALL SELECT csn, entry_time, fsd_id, line_no, 'systolic', systolic_text, systolic FROM chart WHERE flo_meas_id = '5'
    UNION ALL SELECT csn, entry_time, fsd_id, line_no, 'diastolic', diastolic_text, diastolic FROM chart WHERE flo_meas_id = '5'
),
summary AS (
    SELECT csn, pat_id, item, min(round(num))::INT AS lowest, max(round(num))::INT AS highest,
           first(round(num) ORDER BY entry_time, fsd_id, line_no) AS first_whole,
           first(said ORDER BY entry_time, fsd_id, line_no) AS first_text,
           last(said ORDER BY entry_time, fsd_id, line_no) AS last_text
    FROM delivery JOIN reading USING (csn) WHERE entry_time <= delivery_time GROUP BY csn, pat_id, item
)
SELECT csn, pat_id,
       max(first_text) FILTER (item = '11') AS first_height,
       max(first_whole::DOUBLE * 0.0283495) FILTER (item = '14') AS first_weight,
       max(first_text) FILTER (item = '301070') AS first_bmi,
       max(first_text) FILTER (item = 'systolic') AS first_sbp,
       max(highest) FILTER (item = 'systolic') AS max_sbp, min(lowest) FILTER (item = 'systolic') AS min_sbp,
       max(first_text) FILTER (item = 'diastolic') AS first_dbp,
       max(highest) FILTER (item = 'diastolic') AS max_dbp, min(lowest) FILTER (item = 'diastolic') AS min_dbp,
       max(first_text) FILTER (item = '8') AS first_pulse,
       max(highest) FILTER (item = '8') AS max_pulse, min(lowest) FILTER (item = '8') AS min_pulse,
       max(first_text) FILTER (item = '301240') AS first_hr,
       max(highest) FILTER (item = '301240') AS max_hr, min(lowest) FILTER (item = '301240') AS min_hr,
       max(first_text) FILTER (item = '9') AS first_rr,
       max(highest) FILTER (item = '9') AS max_rr, min(lowest) FILTER (item = '9') AS min_rr,
       max(first_text) FILTER (item = '10') AS first_o2sat,
       max(highest) FILTER (item = '10') AS max_o2sat, min(lowest) FILTER (item = '10') AS min_o2sat,
       max(first_text) FILTER (item = '6') AS first_temp,
       max(highest) FILTER (item = '6') AS max_temp, min(lowest) FILTER (item = '6') AS min_temp,
       max(last_text) FILTER (item = '12012') AS fetal_heart_rate,
       max(last_text) FILTER (item = '12301') AS dtr_rue,
       max(last_text) FILTER (item = '12302') AS dtr_lue,
       max(last_text) FILTER (item = '12303') AS dtr_rle,
       max(last_text) FILTER (item = '12305') AS dtr_lle,
       max(last_text) FILTER (item = '304005151') AS respiratory_support,
       max(last_text) FILTER (item = '7922') AS flow_rate
FROM summary GROUP BY csn, pat_id
