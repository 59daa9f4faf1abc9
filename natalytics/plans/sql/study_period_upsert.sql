WITH period(run, first_day, end_day) AS (
    VALUES (1, DATE '2023-07-06', DATE '2023-11-01'), (2, DATE '2023-10-01', DATE '2024-02-01')
)
SELECT csn, pat_id, min(birth_time) AS delivery_time, min(ob_del_blood_loss) AS recorded_loss,
       min(ob_hx_gest_age) AS gestation, count(*)::INT AS birth_count,
       min(run) OVER (PARTITION BY csn) AS first_run, run AS last_run
FROM birth_record JOIN period ON ob_delivery_date >= first_day AND ob_delivery_date < end_day
GROUP BY csn, pat_id, run
QUALIFY run = max(run) OVER (PARTITION BY csn)
