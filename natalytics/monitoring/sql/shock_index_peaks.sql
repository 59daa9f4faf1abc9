WITH pressure AS (
    SELECT csn, entry_time AS pressure_time, last(round(systolic)::INT ORDER BY fsd_id, line_no) AS sbp
    FROM chart WHERE flo_meas_id = '5' AND round(systolic) BETWEEN 40 AND 300 GROUP BY csn, entry_time
),
rate AS (SELECT * FROM chart_once WHERE flo_meas_id IN ('8', '301240') AND round(num) BETWEEN 20 AND 250),
pair AS (
    SELECT r.csn, entry_time, round(num)::INT / sbp AS shock_index
    FROM rate r ASOF JOIN pressure p ON r.csn = p.csn AND entry_time >= pressure_time
    WHERE pressure_time >= entry_time - INTERVAL 15 MINUTE
)
SELECT csn, count(*) AS pair_count, max(shock_index) AS peak_index, count(*) FILTER (shock_index >= 1) AS high_pairs,
       min(entry_time) FILTER (shock_index >= 1) AS first_high_time
FROM pair GROUP BY csn
