WITH any_delivery AS (
    SELECT pat_id, csn, min(ob_delivery_date) AS dated, min(ob_del_blood_loss) AS loss,
           CASE WHEN loss >= 1000 THEN 'case' WHEN loss < 1000 THEN 'control' ELSE 'unknown' END AS status
    FROM birth_record WHERE ob_delivery_date IS NOT NULL GROUP BY pat_id, csn
),
followed AS (
    SELECT loss, lag(status, 1, 'none') OVER history AS previous_status, dated::DATE - lag(dated::DATE) OVER history AS gap,
           least(count(*) FILTER (status = 'case') OVER history - (status = 'case')::INT, 2)::INT AS earlier_cases
    FROM any_delivery WINDOW history AS (PARTITION BY pat_id ORDER BY dated, csn)
)
SELECT previous_status, earlier_cases, count(*) AS deliveries, count(loss) AS measured,
       count(*) FILTER (loss >= 1000) AS cases, cases / nullif(measured, 0) AS rate, avg(gap) AS mean_gap_days
FROM followed GROUP BY previous_status, earlier_cases
