SELECT csn, flo_meas_id, count(*) AS readings, count(num) AS numeric_readings,
       min(entry_time) AS first_time, first(meas_value ORDER BY entry_time, fsd_id, line_no) AS first_text,
       max(entry_time) AS last_time, last(meas_value ORDER BY entry_time, fsd_id, line_no) AS last_text,
       min(num) AS min_number, max(num) AS max_number
FROM chart_once
WHERE csn IS NOT NULL AND flo_meas_id IS NOT NULL AND entry_time IS NOT NULL
GROUP BY csn, flo_meas_id
