WITH answer AS (
    SELECT csn, d.pat_id, right(flo_meas_id, 3) AS item, meas_value, ifnull(meas_value, '') AS said
    FROM delivery d JOIN chart USING (csn)
    WHERE entry_time <= delivery_time
      AND regexp_full_match(flo_meas_id, '1020100(676|677|678|679|682|683|685|686|687|688|689|690|691|829|831)')
)
SELECT csn, pat_id,
       bool_or(item = '679' AND said = 'First degree relative with history of postpartum hemorrhage')::INT AS family_hx,
       max(meas_value) FILTER (item = '677') AS prior_vd,
       max(CASE said WHEN 'History of one postpartum hemorrhage' THEN 1
                     WHEN 'History of more than one postpartum hemorrhage' THEN 2 ELSE 0 END
       ) FILTER (item = '679') AS prior_hemorrhage,
       bool_or(item = '676' AND said = 'Prior cesarean birth')::INT AS prior_cd,
       bool_or(item = '676' AND said = 'Prior uterine incision')::INT AS prior_uterine_incision,
       max(meas_value) FILTER (item = '682') AS fibroids,
       max(meas_value) FILTER (item = '685') AS polyhydramnios,
       max(CASE said WHEN 'Placenta previa' THEN 1 WHEN 'Low lying placenta' THEN 2 ELSE 0 END
       ) FILTER (item = '688') AS placenta_previa,
       max(meas_value) FILTER (item = '686') AS active_bleeding,
       max(meas_value) FILTER (item = '691') AS placental_abruption,
       bool_or(item = '687' AND contains(said, 'Placenta accreta'))::INT AS placenta_accreta,
       bool_or(item = '687' AND contains(said, 'Placenta percreta'))::INT AS placenta_percreta,
       max(meas_value) FILTER (item = '831') AS fetal_demise,
       max(meas_value) FILTER (item = '683') AS chorio,
       max(meas_value) FILTER (item = '829') AS induction,
       max(meas_value) FILTER (item = '689') AS prolonged,
       max(meas_value) FILTER (item = '690') AS prolonged_2nd,
       max(meas_value) FILTER (item = '678') AS bleeding_disorder
FROM answer GROUP BY csn, pat_id
