WITH grid AS (
    SELECT csn, hour_offset, delivery_time + to_hours(hour_offset) AS grid_time
    FROM (SELECT *, unnest(range(-12, 13))::INT AS hour_offset FROM delivery WHERE delivery_time IS NOT NULL)
),
reading AS (
    SELECT *, if(flo_meas_id = '5', systolic, num) AS x FROM chart WHERE flo_meas_id IN ('8', '5', '10', '6') AND x IS NOT NULL
)
SELECT g.csn, hour_offset, grid_time,
       last(x ORDER BY entry_time, fsd_id, line_no) FILTER (flo_meas_id = '8') AS pulse,
       last(x ORDER BY entry_time, fsd_id, line_no) FILTER (flo_meas_id = '5') AS sbp,
       last(x ORDER BY entry_time, fsd_id, line_no) FILTER (flo_meas_id = '10') AS o2sat,
       last(x ORDER BY entry_time, fsd_id, line_no) FILTER (flo_meas_id = '6') AS temperature
FROM grid g LEFT JOIN reading r ON r.csn = g.csn AND entry_time BETWEEN grid_time - INTERVAL 4 HOUR AND grid_time
GROUP BY g.csn, hour_offset, grid_time
