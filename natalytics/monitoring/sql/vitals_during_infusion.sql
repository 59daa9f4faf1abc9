SELECT order_med_id, i.line_no, i.csn, start_time, end_time,
       count(num) FILTER (flo_meas_id IN ('8', '301240')) AS heart_readings,
       avg(num::DOUBLE) FILTER (flo_meas_id IN ('8', '301240')) AS mean_heart_rate,
       min(num) FILTER (flo_meas_id = '9') AS min_respirations, min(num) FILTER (flo_meas_id = '10') AS min_o2sat
FROM infusion i LEFT JOIN chart_once c ON c.csn = i.csn AND entry_time >= start_time AND entry_time < end_time
WHERE is_oxytocin OR medication_id = '126576'
GROUP BY order_med_id, i.line_no, i.csn, start_time, end_time
