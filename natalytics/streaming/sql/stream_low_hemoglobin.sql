SELECT order_proc_id, line_no, pat_id, pat_enc_csn_id AS csn, num AS hemoglobin, order_inst, result_date,
       date_diff('minute', order_inst, result_date) AS turnaround_minutes
FROM result_once JOIN order_proc USING (order_proc_id)
WHERE component_id IN ('93', '10624', '10477', '4570') AND num >= 2 AND num < 8
