WITH known AS (
    SELECT 'patient' AS target, pat_id AS id FROM patient
    UNION ALL SELECT 'encounter', pat_enc_csn_id::VARCHAR FROM pat_enc
    UNION ALL SELECT 'order', order_proc_id::VARCHAR FROM order_proc
    UNION ALL SELECT 'drug order', order_med_id::VARCHAR FROM order_med
    UNION ALL SELECT category, code FROM master_code WHERE category IN ('dx', 'medication')
),
links AS (
    SELECT 'pat_enc.pat_id' AS link, 'patient' AS target, list(pat_id) AS ids FROM pat_enc
    UNION ALL SELECT 'ob_delivery.ob_delivery_baby_id', 'patient', list(ob_delivery_baby_id) FROM ob_delivery
    UNION ALL SELECT 'pat_history.pat_id', 'patient', list(pat_id) FROM pat_history
    UNION ALL SELECT 'problem_list.pat_id', 'patient', list(pat_id) FROM problem_list
    UNION ALL SELECT 'order_proc.pat_id', 'patient', list(pat_id) FROM order_proc
    UNION ALL SELECT 'ob_delivery.delivery_date_csn', 'encounter', list(delivery_date_csn::VARCHAR) FROM ob_delivery
    UNION ALL SELECT 'pat_history.hx_link_enc_csn_id', 'encounter', list(hx_link_enc_csn_id::VARCHAR) FROM pat_history
    UNION ALL SELECT 'flowsheet_meas.pat_enc_csn_id', 'encounter', list(pat_enc_csn_id::VARCHAR) FROM flowsheet_meas
    UNION ALL SELECT 'order_proc.pat_enc_csn_id', 'encounter', list(pat_enc_csn_id::VARCHAR) FROM order_proc
    UNION ALL SELECT 'order_med.pat_enc_csn_id', 'encounter', list(pat_enc_csn_id::VARCHAR) FROM order_med
    UNION ALL SELECT 'order_results.order_proc_id', 'order', list(order_proc_id::VARCHAR) FROM order_results
    UNION ALL SELECT 'mar_admin_info.order_med_id', 'drug order', list(order_med_id::VARCHAR) FROM mar_admin_info
    UNION ALL SELECT 'problem_list.dx_id', 'dx', list(dx_id) FROM problem_list
    UNION ALL SELECT 'order_med.medication_id', 'medication', list(medication_id) FROM order_med
),
orphan AS (
    SELECT link, id FROM (SELECT link, target, unnest(ids) AS id FROM links) ANTI JOIN known USING (target, id)
)
SELECT link, ifnull(len(ids), 0) AS row_count, ifnull(len(ids) - list_count(ids), 0) AS null_rows,
       (SELECT count(id) FROM orphan o WHERE o.link = l.link) AS orphan_rows,
       (SELECT count(DISTINCT id) FROM orphan o WHERE o.link = l.link) AS orphan_values
FROM links l
