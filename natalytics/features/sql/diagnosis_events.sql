SELECT e.*,
       (EXISTS (
           SELECT 1 FROM problem_list p JOIN dx_code c USING (dx_id)
           WHERE p.pat_id = e.pat_id AND p.date_of_entry = e.event_time AND c.icd_code = e.icd_code
       ))::INT AS in_problem_list,
       (EXISTS (
           SELECT 1 FROM encounter_code c
           WHERE c.pat_id = e.pat_id AND c.contact_date = e.event_time AND c.icd_code = e.icd_code
       ))::INT AS in_encounter
FROM dx_event e
