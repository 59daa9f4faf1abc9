WITH placed AS (
    SELECT *, time_bucket(INTERVAL 30 MINUTE, entry_time) - to_minutes(unnest([0, 30])) AS window_start
    FROM chart_once WHERE csn IS NOT NULL AND entry_time IS NOT NULL
)
SELECT csn, window_start, count(*) FILTER (flo_meas_id IN ('8', '301240') AND num > 120) AS fast_heart,
       count(*) FILTER (flo_meas_id = '5' AND systolic < 90) AS low_pressure,
       count(*) FILTER (flo_meas_id = '10' AND num < 95) AS low_oxygen
FROM placed GROUP BY csn, window_start
HAVING fast_heart + low_pressure + low_oxygen >= 2
