-- uses: delivery_cohort delivery_details prior_admissions blood_loss_totals social_history race_ethnicity
-- uses: obstetric_history prior_cesarean_count diagnosis_flags admission_vitals preadmission_vitals nursing_checklist
-- uses: pregnancy_labs predelivery_labs blood_type postpartum_labs transfusion_units medication_flags
-- uses: predelivery_doses anesthesia_administrations postpartum_doses
SELECT 'delivery_cohort' AS stage, count(*) AS row_count, count(DISTINCT pat_id) AS patients FROM delivery_cohort
UNION ALL SELECT 'delivery_details', count(*), count(DISTINCT pat_id) FROM delivery_details
UNION ALL SELECT 'prior_admissions', count(*), count(DISTINCT pat_id) FROM prior_admissions
UNION ALL SELECT 'blood_loss_totals', count(*), count(DISTINCT pat_id) FROM blood_loss_totals
UNION ALL SELECT 'social_history', count(*), count(DISTINCT pat_id) FROM social_history
UNION ALL SELECT 'race_ethnicity', count(*), count(DISTINCT pat_id) FROM race_ethnicity
UNION ALL SELECT 'obstetric_history', count(*), count(DISTINCT pat_id) FROM obstetric_history
UNION ALL SELECT 'prior_cesarean_count', count(*), count(DISTINCT pat_id) FROM prior_cesarean_count
UNION ALL SELECT 'diagnosis_flags', count(*), count(DISTINCT pat_id) FROM diagnosis_flags
UNION ALL SELECT 'admission_vitals', count(*), count(DISTINCT pat_id) FROM admission_vitals
UNION ALL SELECT 'preadmission_vitals', count(*), count(DISTINCT pat_id) FROM preadmission_vitals
UNION ALL SELECT 'nursing_checklist', count(*), count(DISTINCT pat_id) FROM nursing_checklist
UNION ALL SELECT 'pregnancy_labs', count(*), count(DISTINCT pat_id) FROM pregnancy_labs
UNION ALL SELECT 'predelivery_labs', count(*), count(DISTINCT pat_id) FROM predelivery_labs
UNION ALL SELECT 'blood_type', count(*), count(DISTINCT pat_id) FROM blood_type
UNION ALL SELECT 'postpartum_labs', count(*), count(DISTINCT pat_id) FROM postpartum_labs
UNION ALL SELECT 'transfusion_units', count(*), count(DISTINCT pat_id) FROM transfusion_units
UNION ALL SELECT 'medication_flags', count(*), count(DISTINCT pat_id) FROM medication_flags
UNION ALL SELECT 'predelivery_doses', count(*), count(DISTINCT pat_id) FROM predelivery_doses
UNION ALL SELECT 'anesthesia_administrations', count(*), count(DISTINCT pat_id) FROM anesthesia_administrations
UNION ALL SELECT 'postpartum_doses', count(*), count(DISTINCT pat_id) FROM postpartum_doses
