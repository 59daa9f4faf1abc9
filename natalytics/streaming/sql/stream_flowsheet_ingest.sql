SELECT load_time::DATE AS load_date, count(*) AS measurements, count(DISTINCT pat_enc_csn_id) AS encounters,
       count(*) FILTER (load_time > entry_time + INTERVAL 48 HOUR) AS late_rows,
       count(*) FILTER (entry_time IS NULL) AS untimed_rows
FROM (SELECT DISTINCT * FROM flowsheet_meas) GROUP BY load_date
