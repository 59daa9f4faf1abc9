WITH unit AS (
    SELECT csn, unit_num, min(started) AS started FROM blood_unit
    WHERE proc_id = '58666' AND unit_num IS NOT NULL AND started IS NOT NULL GROUP BY csn, unit_num
),
counted AS (
    SELECT a.csn, a.started, count(*) FILTER (b.started > a.started - INTERVAL 1 HOUR) AS in_hour,
           count(*) FILTER (b.started > a.started - INTERVAL 24 HOUR) AS in_day
    FROM unit a JOIN unit b ON b.csn = a.csn AND b.started <= a.started GROUP BY a.csn, a.unit_num, a.started
)
SELECT csn, count(*) AS units, max(in_hour) AS max_units_1h, max(in_day) AS max_units_24h,
       min(started) FILTER (in_hour >= 4 OR in_day >= 10) AS massive_time
FROM counted GROUP BY csn
