WITH dose AS (
    SELECT *, coalesce(next_time, greatest(order_end_time, taken_time)) AS stopped,
           coalesce(infusion_rate::DOUBLE * date_diff('minute', taken_time, stopped) / 60 * factor, sig) AS amount
    FROM delivery JOIN drug_order USING (csn) JOIN timed_action USING (order_med_id)
    WHERE is_starting AND taken_time >= delivery_time
      AND (is_oxytocin OR generic_code IN ('1182', '957', '1185', '2263', '11854'))
)
SELECT csn, pat_id, sum(amount) FILTER (is_oxytocin) AS oxytocin_total_postpartum,
       sum(amount) FILTER (generic_code = '1182') AS methergine_total_postpartum,
       sum(amount) FILTER (generic_code = '957') AS cytotec_total_postpartum,
       sum(amount) FILTER (generic_code = '1185') AS hemabate_total_postpartum,
       bool_or(generic_code IN ('2263', '11854'))::INT AS txa_postpartum
FROM dose GROUP BY csn, pat_id
