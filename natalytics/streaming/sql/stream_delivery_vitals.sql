WITH sign(measure, flo_meas_id) AS (
    VALUES ('pulse', '8'), ('hr', '301240'), ('rr', '9'), ('o2sat', '10'), ('temp', '6'), ('sbp', '5'), ('dbp', '5')
),
reading AS (
    SELECT csn, measure, entry_time, fsd_id, line_no,
           round(CASE measure WHEN 'sbp' THEN systolic WHEN 'dbp' THEN diastolic ELSE num END)::INT AS x
    FROM delivery JOIN chart USING (csn) JOIN sign USING (flo_meas_id) WHERE entry_time <= delivery_time
)
SELECT csn, measure, first(x ORDER BY entry_time, fsd_id, line_no) AS first_reading, min(entry_time) AS first_time,
       min(x) AS min_reading, max(x) AS max_reading
FROM reading WHERE x IS NOT NULL GROUP BY csn, measure
