SELECT csn, result_date, pat_id,
       min(ord_value) FILTER (component_id IN ('93', '10624', '10477', '4570')) AS pp_hemoglobin,
       min(ord_value) FILTER (component_id IN ('244', '5510', '10629')) AS pp_hematocrit
FROM delivery_result
WHERE date_diff('hour', delivery_time, result_date) BETWEEN 4 AND 48
GROUP BY csn, result_date, pat_id
