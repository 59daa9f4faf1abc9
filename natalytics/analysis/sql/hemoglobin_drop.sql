WITH reading AS (
    SELECT * FROM delivery_result WHERE component_id IN ('93', '10624', '10477', '4570') AND num BETWEEN 2 AND 25
),
baseline AS (
    SELECT * FROM reading WHERE result_date <= delivery_time AND date_diff('month', result_date, delivery_time) <= 1
    QUALIFY row_number() OVER (PARTITION BY csn ORDER BY result_date DESC, order_proc_id DESC, line_no DESC) = 1
),
nadir AS (
    SELECT * FROM reading WHERE date_diff('hour', delivery_time, result_date) BETWEEN 4 AND 48
    QUALIFY row_number() OVER (PARTITION BY csn ORDER BY num, result_date) = 1
)
SELECT csn, b.num AS baseline_hgb, b.result_date AS baseline_time, n.num AS nadir_hgb, n.result_date AS nadir_time,
       (b.num - n.num)::DECIMAL(18, 6) AS hgb_drop, (hgb_drop >= 2 AND ifnull(b.recorded_loss, 0) < 1000)::INT AS hidden_bleeding
FROM baseline b JOIN nadir n USING (csn)
