SELECT csn, pat_id,
       CASE WHEN bool_or(component_id = '13385' AND ord_value = 'Positive') THEN 1
            WHEN bool_or(component_id = '13385' AND ord_value = 'Negative') THEN 0 END AS gbs,
       last(ord_value ORDER BY order_inst, order_proc_id, line_no) FILTER (component_id = '4478') AS glucose_50g,
       last(ord_value ORDER BY order_inst, order_proc_id, line_no) FILTER (component_id = '4573') AS glucose_1h,
       last(ord_value ORDER BY order_inst, order_proc_id, line_no) FILTER (component_id = '4587') AS glucose_2h,
       last(ord_value ORDER BY order_inst, order_proc_id, line_no) FILTER (component_id = '4593') AS glucose_3h
FROM delivery_result
WHERE component_id IN ('13385', '4478', '4573', '4587', '4593')
  AND order_inst < delivery_time AND date_diff('month', order_inst, delivery_time) <= 9
GROUP BY csn, pat_id
