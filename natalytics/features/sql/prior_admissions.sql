SELECT d.csn, e.pat_enc_csn_id AS prior_csn, d.pat_id, e.hosp_admsn_time AS prior_admsn_time
FROM delivery d JOIN pat_enc e ON e.episode_id = d.pregnancy AND e.pat_enc_csn_id <> d.csn
WHERE e.adt_pat_class_c IN ('101', '104') AND e.adt_patient_stat_c <> 6 AND e.hosp_admsn_time < d.hosp_admsn_time
