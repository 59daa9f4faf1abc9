SELECT d.csn, d.pat_id, count(DISTINCT s.log_id) AS prior_cd_cpt
FROM delivery d LEFT JOIN cesarean_surgery s ON s.pat_id = d.pat_id AND s.procedure_date <= d.delivery_time
GROUP BY d.csn, d.pat_id
