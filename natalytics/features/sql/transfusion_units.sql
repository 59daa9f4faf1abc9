SELECT csn, pat_id,
       count(DISTINCT unit_num) FILTER (proc_id = '58666') AS rbc,
       count(DISTINCT unit_num) FILTER (proc_id = '58667') AS platelets,
       count(DISTINCT unit_num) FILTER (proc_id = '58669') AS ffp,
       count(DISTINCT unit_num) FILTER (proc_id = '58670') AS cryo
FROM delivery JOIN blood_unit USING (csn)
WHERE started >= delivery_time
GROUP BY csn, pat_id
