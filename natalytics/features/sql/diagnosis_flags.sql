SELECT csn, pat_id,
       max(if(feature = 'prior_hemorrhage', 1, 0)) AS prior_hemorrhage,
       max(if(feature = 'prior_atonic_hemorrhage', 1, 0)) AS prior_atonic_hemorrhage,
       max(if(feature = 'chronic_hypertension', 1, 0)) AS chronic_hypertension,
       max(if(feature = 'gest_hypertension', 1, 0)) AS gest_hypertension,
       max(if(feature = 'pree_nosf', 1, 0)) AS pree_nosf,
       max(if(feature = 'pree_sf', 1, 0)) AS pree_sf,
       max(if(feature = 'eclampsia', 1, 0)) AS eclampsia,
       max(if(feature = 'hellp', 1, 0)) AS hellp,
       max(if(feature = 'chronic_dm', 1, 0)) AS chronic_dm,
       max(if(feature = 'gest_dm', 1, 0)) AS gest_dm,
       max(if(feature = 'anemia', 1, 0)) AS anemia,
       max(if(feature = 'obesity', 1, 0)) AS obesity,
       max(if(feature = 'leiomyomas', 1, 0)) AS leiomyomas,
       max(if(feature = 'polyhydramnios', 1, 0)) AS polyhydramnios,
       max(if(feature = 'multiple_gest', 1, 0)) AS multiple_gest,
       max(if(feature = 'placenta_previa', 1, 0)) AS placenta_previa,
       max(if(feature = 'placental_abruption', 1, 0)) AS placental_abruption,
       max(if(feature = 'placenta_accreta', 1, 0)) AS placenta_accreta,
       max(if(feature = 'placenta_increta', 1, 0)) AS placenta_increta,
       max(if(feature = 'placenta_percreta', 1, 0)) AS placenta_percreta,
       max(if(feature = 'antepartum_hemorrhage', 1, 0)) AS antepartum_hemorrhage,
       max(if(feature = 'fetal_demise', 1, 0)) AS fetal_demise,
       max(if(feature = 'chorioamnionitis', 1, 0)) AS chorioamnionitis,
       max(if(feature = 'art', 1, 0)) AS art,
       max(if(feature = 'small_for_gest_age', 1, 0)) AS small_for_gest_age,
       max(if(feature = 'large_for_gest_age', 1, 0)) AS large_for_gest_age,
       max(if(feature = 'seizure_disorder', 1, 0)) AS seizure_disorder,
       max(if(feature = 'tobacco_use', 1, 0)) AS tobacco_use,
       max(if(feature = 'drug_use', 1, 0)) AS drug_use,
       max(if(feature = 'heart_disease', 1, 0)) AS heart_disease,
       max(if(feature = 'thyroid_disease', 1, 0)) AS thyroid_disease,
       max(if(feature = 'renal_disease', 1, 0)) AS renal_disease,
       max(if(feature = 'asthma', 1, 0)) AS asthma,
       max(if(feature = 'depression', 1, 0)) AS depression,
       max(if(feature = 'gi_disease', 1, 0)) AS gi_disease,
       max(if(feature = 'thrombocytopenia', 1, 0)) AS thrombocytopenia,
       max(if(feature = 'coagulopathy', 1, 0)) AS coagulopathy,
       max(if(feature = 'breech', 1, 0)) AS breech,
       max(if(feature = 'prom', 1, 0)) AS prom,
       max(if(feature = 'gbs', 1, 0)) AS gbs
FROM delivery
JOIN dx_event e USING (pat_id)
LEFT JOIN dx_match m ON m.icd_code = e.icd_code AND m.rule_set = 'diagnosis'
WHERE event_time < delivery_time
GROUP BY csn, pat_id
