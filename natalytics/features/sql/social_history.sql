SELECT d.pat_id, d.csn, m.code_name AS marital_status, s.education_level, s.tobacco_use, s.drug_use
FROM delivery d
JOIN patient p USING (pat_id)
LEFT JOIN master_code m ON m.category = 'marital_status' AND m.code = p.marital_status_c
LEFT JOIN social_contact s ON s.pat_id = d.pat_id AND s.contacted <= d.delivery_time
QUALIFY row_number() OVER (PARTITION BY d.pat_id ORDER BY s.contacted NULLS FIRST, d.csn, s.hx_csn_id) = 1
