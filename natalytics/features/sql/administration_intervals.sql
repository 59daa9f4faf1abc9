SELECT order_med_id, line_no, (row_number() OVER actions)::INT AS sequence_no, mar_action_c, taken_time, infusion_rate,
       next_time, lead(mar_action_c) OVER actions AS next_action_c, date_diff('minute', taken_time, next_time) AS minutes
FROM timed_action_once
WINDOW actions AS (PARTITION BY order_med_id ORDER BY taken_time, line_no)
