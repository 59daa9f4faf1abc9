WITH dose AS (
    SELECT *, coalesce(if(next_time < delivery_time, next_time, NULL),
                       if(order_end_time > taken_time, least(order_end_time, delivery_time), delivery_time)) AS stopped,
           coalesce(infusion_rate::DOUBLE * date_diff('minute', taken_time, stopped) / 60 * factor, sig) AS amount
    FROM delivery JOIN drug_order USING (csn) JOIN timed_action USING (order_med_id)
    WHERE is_starting AND taken_time <= delivery_time AND (is_oxytocin OR medication_id = '126576')
)
SELECT csn, pat_id, sum(amount) FILTER (is_oxytocin) AS oxytocin_total,
       sum(amount) FILTER (medication_id = '126576') AS magnesium_total
FROM dose GROUP BY csn, pat_id
