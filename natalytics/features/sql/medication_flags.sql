SELECT csn, pat_id,
       bool_or(starts_with(generic_name, 'insulin') IS TRUE)::INT AS insulin,
       bool_or(is_oxytocin IS TRUE)::INT AS oxytocin,
       bool_or(medication_id = '126576')::INT AS magnesium,
       bool_or(generic_code = '1692')::INT AS terbutaline,
       bool_or(generic_code IN ('163', '11701'))::INT AS nifedipine,
       bool_or(generic_code IN ('10591', '2807', '2808'))::INT AS indomethacin,
       bool_or(generic_code = '2336')::INT AS steroid,
       bool_or(list_has_any(groupers, ['4080000030', '4080000016']) IS TRUE
               AND generic_code NOT IN ('3015', '9766', '3011', '3014', '3010'))::INT AS antibiotic,
       bool_or(list_contains(groupers, '4080100032') IS TRUE)::INT AS anticoagulant,
       bool_or(generic_code = '957')::INT AS cytotec
FROM delivery JOIN drug_order USING (csn) JOIN drug_action USING (order_med_id)
WHERE is_given AND taken_time <= delivery_time
GROUP BY csn, pat_id
