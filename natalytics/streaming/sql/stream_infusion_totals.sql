SELECT order_med_id, count(*) AS actions,
       ifnull(sum(sig) FILTER (is_starting AND infusion_rate IS NULL), 0)::DOUBLE AS single_total,
       ifnull(sum(infusion_rate::DOUBLE * date_diff('minute', taken_time, next_time) / 60) FILTER (is_starting), 0)
           * CASE conc_name_c WHEN '37' THEN 100 WHEN '81' THEN 2 WHEN '83' THEN 0.06 ELSE 1 END AS infused_total,
       max(taken_time) AS last_time,
       last((is_starting AND infusion_rate > 0) IS TRUE ORDER BY taken_time, line_no)::INT AS running
FROM timed_action_once JOIN order_med USING (order_med_id)
GROUP BY order_med_id, conc_name_c
