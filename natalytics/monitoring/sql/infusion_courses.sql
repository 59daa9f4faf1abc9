WITH opening AS (
    SELECT DISTINCT csn, generic_code, start_time AS opened FROM infusion a
    WHERE NOT EXISTS (
        SELECT 1 FROM infusion b
        WHERE b.csn = a.csn AND b.generic_code = a.generic_code AND b.start_time < a.start_time AND b.end_time >= a.start_time
    )
)
SELECT i.csn, i.generic_code, opened AS start_time, max(i.end_time) AS end_time, count(*) AS interval_count,
       count(DISTINCT order_med_id) AS order_count, max(infusion_rate) AS peak_rate
FROM infusion i ASOF JOIN opening o ON i.csn = o.csn AND i.generic_code = o.generic_code AND i.start_time >= opened
GROUP BY i.csn, i.generic_code, opened
