SELECT csn, count(*) AS measurements, ifnull(sum(round(num)) FILTER (is_loss), 0)::BIGINT AS charted_loss,
       max(round(num)::INT) FILTER (flo_meas_id = '8' AND entry_time <= delivery_time) AS max_pulse,
       max(load_time) AS last_load_time,
       CASE WHEN bool_and(load_time >= DATE '2023-11-01') THEN 'inserted'
            WHEN bool_and(load_time < DATE '2023-11-01') THEN 'unchanged' ELSE 'updated' END AS refresh_state
FROM delivery JOIN chart_once USING (csn)
GROUP BY csn
