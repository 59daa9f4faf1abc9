SELECT d.csn, d.pat_id, p.pat_mrn_id, d.pregnancy AS pregnancy_episode, b.delivery_episode_id, d.age AS pat_age,
       d.delivery_time, d.gestation AS gest_age_days_total, b.gest_age_weeks, b.gest_age_days, b.ped_gest_age, d.preterm,
       CASE WHEN y.parent_code IN ('1', '8', '10', '13', '103', '104', '108') THEN 'Private'
            WHEN y.parent_code IN ('2', '3', '6', '7', '11', '100', '102', '105', '106', '109') THEN 'Government'
            WHEN y.parent_code IN ('5', '9', '12', '101') THEN 'Other'
            WHEN y.parent_code = '4' THEN 'Uninsured' END AS insurance,
       d.recorded_loss AS ob_del_blood_loss, d.hosp_admsn_time, d.hosp_disch_time
FROM delivery d
JOIN patient p USING (pat_id)
JOIN (
    SELECT csn, min(summary_block_id) AS delivery_episode_id, min(ob_hx_gest_age // 7) AS gest_age_weeks,
           min(ob_hx_gest_age % 7) AS gest_age_days, min(ped_gest_age) AS ped_gest_age
    FROM study_birth GROUP BY csn
) b USING (csn)
LEFT JOIN master_code y ON y.category = 'payor' AND y.code = d.payor_id
