-- uses: delivery_cohort delivery_details prior_admissions blood_loss_totals social_history race_ethnicity
-- uses: obstetric_history prior_cesarean_count diagnosis_flags admission_vitals preadmission_vitals nursing_checklist
-- uses: pregnancy_labs predelivery_labs blood_type postpartum_labs transfusion_units medication_flags
-- uses: predelivery_doses anesthesia_administrations postpartum_doses
SELECT DISTINCT
    pat_mrn_id, c.csn, pat_age, c.delivery_time, hosp_admsn_time, hosp_disch_time,
    ifnull(v.first_height, pv.first_height) AS height, ifnull(v.first_weight, pv.first_weight) AS admission_weight,
    ifnull(v.first_bmi, pv.first_bmi) AS admission_bmi, race, ethnicity,
    gest_age_days_total AS gest_age, ob_parity, if(ob_premature >= 1, 1, 0) AS prior_preterm_birth,
    dx.prior_hemorrhage, family_hx, prior_cd_cpt AS prior_cd, greatest(dx.gbs, pl.gbs, 0) AS gbs,
    insurance, marital_status, education_level, s.tobacco_use, s.drug_use,
    chronic_hypertension, gest_hypertension, pree_nosf, pree_sf, eclampsia, hellp, chronic_dm, gest_dm, anemia,
    obesity, leiomyomas, dx.polyhydramnios, multiple_gest, dx.placenta_previa, dx.placental_abruption,
    dx.placenta_accreta, placenta_increta, dx.placenta_percreta, antepartum_hemorrhage, dx.fetal_demise,
    chorioamnionitis, art, small_for_gest_age, large_for_gest_age, seizure_disorder,
    dx.tobacco_use AS dx_tobacco_use, dx.drug_use AS dx_drug_use, heart_disease, thyroid_disease, renal_disease,
    asthma, depression, gi_disease, thrombocytopenia, coagulopathy, breech, prom,
    placenta_removal, if(contains(presentation, 'Breech'), 1, 0) AS delivery_breech, fetal_heart_rate,
    (c.csn IN (SELECT prior_csn FROM prior_admissions))::INT AS prior_hosp, b.induction, augmentation,
    if(contains(delivery_method, 'Spontaneous'), 1, 0) AS spontaneous_labor, ob_del_1st_stage_hr,
    ob_del_1st_stage_m, ob_del_2nd_stage_hr, ob_del_2nd_stage_m,
    if(contains(anesthesia_type, 'Epidural'), 1, 0) AS epidural_analgesia, dtr_rue, dtr_lue, dtr_rle,
    respiratory_support, episiotomy, lacerations,
    if(regexp_matches(delivery_method, 'Forceps|Vacuum'), 1, 0) AS instrumented,
    if(contains(delivery_method, 'C-section'), 1, 0) AS cesarean_delivery,
    if(anesthesia_type = 'General' OR c.csn IN (SELECT csn FROM anesthesia_administrations), 1, 0) AS general_anesthesia,
    insulin, oxytocin, oxytocin_total, magnesium, magnesium_total, terbutaline, nifedipine, indomethacin, steroid,
    anticoagulant, antibiotic, cytotec,
    prior_vd, n.prior_hemorrhage AS checklist_prior_hemorrhage, n.prior_cd AS checklist_prior_cd, fibroids,
    n.polyhydramnios AS checklist_polyhydramnios, n.placenta_previa AS checklist_placenta_previa,
    n.placental_abruption AS checklist_placental_abruption, ifnull(n.placenta_accreta, 0) AS invasive_placentation,
    n.placenta_accreta AS checklist_placenta_accreta, n.placenta_percreta AS checklist_placenta_percreta,
    active_bleeding, n.fetal_demise AS checklist_fetal_demise, chorio, n.induction AS checklist_induction,
    prolonged, prolonged_2nd, bleeding_disorder,
    hemoglobin, hematocrit, mch, mchc, mcv, rdwcv, rdwsd, wbc, anc, platelet, na, k, bicarb, cl, bun, creat, ast,
    alt, ap, bili, ca, glucose AS max_glucose, glucose_50g, glucose_1h, glucose_2h, glucose_3h,
    blood_type, rh_factor,
    first_sbp, max_sbp, min_sbp, first_dbp, max_dbp, min_dbp, first_pulse, max_pulse, min_pulse, first_hr, max_hr,
    min_hr, first_rr, max_rr, min_rr, first_o2sat, max_o2sat, min_o2sat, first_temp, max_temp, min_temp,
    ob_del_blood_loss, iu_tamponade_output, satellite_tbl, bc_tbl, ebl, volume_removed, tbl, pp_hemoglobin,
    pp_hematocrit,
    ifnull(methergine_total_postpartum, 0) AS methergine_total_postpartum,
    ifnull(hemabate_total_postpartum, 0) AS hemabate_total_postpartum,
    ifnull(cytotec_total_postpartum, 0) AS cytotec_total_postpartum,
    ifnull(oxytocin_total_postpartum, 0) AS oxytocin_total_postpartum,
    ifnull(txa_postpartum, 0) AS txa_postpartum,
    rbc, ffp, cryo, platelets
FROM delivery_cohort c
LEFT JOIN race_ethnicity USING (pat_id)
LEFT JOIN delivery_details b USING (csn)
LEFT JOIN blood_loss_totals USING (csn)
LEFT JOIN social_history s USING (csn)
LEFT JOIN obstetric_history USING (csn)
LEFT JOIN prior_cesarean_count USING (csn)
LEFT JOIN diagnosis_flags dx USING (csn)
LEFT JOIN admission_vitals v USING (csn)
LEFT JOIN preadmission_vitals pv USING (csn)
LEFT JOIN nursing_checklist n USING (csn)
LEFT JOIN pregnancy_labs pl USING (csn)
LEFT JOIN predelivery_labs USING (csn)
LEFT JOIN blood_type USING (csn)
LEFT JOIN postpartum_labs USING (csn)
LEFT JOIN transfusion_units USING (csn)
LEFT JOIN medication_flags USING (csn)
LEFT JOIN predelivery_doses USING (csn)
LEFT JOIN postpartum_doses USING (csn)
