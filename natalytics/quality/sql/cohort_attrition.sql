WITH record AS (
    SELECT r.delivery_date_csn AS csn,
           [true, r.ob_del_epis_type_c IS NOT DISTINCT FROM 10,
            (r.ob_delivery_date >= DATE '2023-07-06' AND r.ob_delivery_date < DATE '2024-02-01') IS TRUE,
            e.pat_enc_csn_id IS NOT NULL, m.pat_id IS NOT NULL,
            coalesce(baby.birth_date, r.ob_del_birth_dttm) IS NOT NULL] AS tests
    FROM ob_delivery r
    LEFT JOIN pat_enc e ON e.pat_enc_csn_id = r.delivery_date_csn
    LEFT JOIN patient m ON m.pat_id = e.pat_id
    LEFT JOIN patient baby ON baby.pat_id = r.ob_delivery_baby_id
),
step(step_no, step_name) AS (
    VALUES (1, 'all_records'), (2, 'delivery_type'), (3, 'in_period'), (4, 'encounter_found'), (5, 'patient_found'),
           (6, 'birth_time_known')
)
SELECT step_no, step_name, count(tests) AS records, count(DISTINCT csn) AS encounters,
       ifnull(lag(count(tests)) OVER (ORDER BY step_no) - count(tests), 0) AS records_removed
FROM step LEFT JOIN record ON NOT list_contains(tests[1:step_no], false)
GROUP BY step_no, step_name
