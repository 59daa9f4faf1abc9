SELECT csn, pat_id, order_med_id, order_inst, medication_name
FROM delivery JOIN drug_order USING (csn) JOIN drug_action USING (order_med_id)
WHERE is_given AND generic_code IN ('11025', '11309', '1587', '8048', '4417', '4620', '1249')
