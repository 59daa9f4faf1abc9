WITH reading AS (
    SELECT csn, entry_time, fsd_id, line_no, round(systolic)::INT AS sbp, round(diastolic)::INT AS dbp,
           sbp >= 160 OR dbp >= 110 AS severe
    FROM chart_once
    WHERE flo_meas_id = '5' AND csn IS NOT NULL AND entry_time IS NOT NULL AND systolic IS NOT NULL AND diastolic IS NOT NULL
),
marked AS (
    SELECT *, NOT severe OR entry_time > lag(entry_time) OVER stay + INTERVAL 60 MINUTE AS is_break
    FROM reading WINDOW stay AS (PARTITION BY csn ORDER BY entry_time, fsd_id, line_no)
),
numbered AS (
    SELECT *, count(*) FILTER (is_break) OVER (PARTITION BY csn ORDER BY entry_time, fsd_id, line_no) AS breaks FROM marked
)
SELECT csn, min(entry_time) AS start_time, max(entry_time) AS end_time, count(*) AS readings,
       max(sbp) AS max_sbp, max(dbp) AS max_dbp
FROM numbered WHERE severe GROUP BY csn, breaks
HAVING end_time >= start_time + INTERVAL 15 MINUTE
