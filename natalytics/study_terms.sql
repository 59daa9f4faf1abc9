-- Terms that the SQL statements of all jobs share, for the default study period and site codes.
WITH birth_record AS (
    SELECT r.*, e.pat_enc_csn_id AS csn, e.pat_id, m.birth_date AS mother_born, baby.ped_gest_age,
           coalesce(baby.birth_date, r.ob_del_birth_dttm) AS birth_time,
           year(r.ob_delivery_date) - year(m.birth_date) AS years_apart
    FROM ob_delivery r
    JOIN pat_enc e ON e.pat_enc_csn_id = r.delivery_date_csn
    JOIN patient m ON m.pat_id = e.pat_id
    LEFT JOIN patient baby ON baby.pat_id = r.ob_delivery_baby_id
    WHERE r.ob_del_epis_type_c = 10
),
study_birth AS (
    SELECT * FROM birth_record WHERE ob_delivery_date >= DATE '2023-07-06' AND ob_delivery_date < DATE '2024-02-01'
),
delivery AS (
    SELECT b.csn, b.pat_id, e.contact_date, e.hosp_admsn_time, e.hosp_disch_time, e.payor_id,
           min(birth_time) AS delivery_time, min(ob_del_blood_loss) AS recorded_loss, min(ob_hx_gest_age) AS gestation,
           min(years_apart - (mother_born + to_years(years_apart::INT) > ob_delivery_date)::INT)::INT AS age,
           min(ob_del_preg_epi_id) AS pregnancy, bool_and(ob_hx_outcome_c IS NOT DISTINCT FROM 3)::INT AS preterm,
           CASE WHEN min(ob_del_blood_loss) >= 1000 THEN 'case'
                WHEN min(ob_del_blood_loss) < 1000 THEN 'control' ELSE 'unknown' END AS outcome_group
    FROM study_birth b JOIN pat_enc e ON e.pat_enc_csn_id = b.csn
    GROUP BY b.csn, b.pat_id, e.contact_date, e.hosp_admsn_time, e.hosp_disch_time, e.payor_id
),
delivery_with_mode AS (
    SELECT d.*, CASE WHEN EXISTS (
        SELECT 1 FROM study_birth b JOIN master_code c ON c.category = 'delivery_type' AND c.code = b.ob_del_deliv_meth_c
        WHERE b.csn = d.csn AND contains(c.code_name, 'C-section')
    ) THEN 'cesarean' ELSE 'other' END AS delivery_mode
    FROM delivery d
),
chart_text AS (
    SELECT * EXCLUDE (pat_enc_csn_id), pat_enc_csn_id AS csn,
           CASE WHEN contains(meas_value, '/') THEN split_part(meas_value, '/', 1) END AS systolic_text,
           CASE WHEN contains(meas_value, '/') THEN substr(meas_value, strpos(meas_value, '/') + 1) END AS diastolic_text
    FROM flowsheet_meas
),
chart AS (
    SELECT *,
           TRY_CAST(regexp_extract(meas_value, '^ *([+-]?[0-9]{1,9}(\.[0-9]{1,6})?) *$', 1) AS DECIMAL(18, 6)) AS num,
           TRY_CAST(regexp_extract(systolic_text, '^ *([+-]?[0-9]{1,9}(\.[0-9]{1,6})?) *$', 1) AS DECIMAL(18, 6)) AS systolic,
           TRY_CAST(regexp_extract(diastolic_text, '^ *([+-]?[0-9]{1,9}(\.[0-9]{1,6})?) *$', 1) AS DECIMAL(18, 6)) AS diastolic,
           flo_meas_id IN ('1221', '8605', '1028605', '1020006075') AS is_loss
    FROM chart_text
),
chart_once AS (SELECT DISTINCT * FROM chart),
result_once AS (
    SELECT DISTINCT *,
           TRY_CAST(regexp_extract(ord_value, '^ *([+-]?[0-9]{1,9}(\.[0-9]{1,6})?) *$', 1) AS DECIMAL(18, 6)) AS num
    FROM order_results
),
delivery_result AS (
    SELECT d.csn, d.pat_id, d.delivery_time, d.recorded_loss, o.order_inst, r.*
    FROM delivery d JOIN order_proc o USING (pat_id) JOIN result_once r USING (order_proc_id)
),
component_analyte AS (
    SELECT DISTINCT component_id, feature AS analyte
    FROM (SELECT DISTINCT component_id FROM order_results)
    JOIN code_rule ON (match_kind = 'exact' AND component_id = match_text)
                   OR (match_kind = 'prefix' AND starts_with(component_id, match_text))
    WHERE rule_set = 'lab'
),
dx_code AS (SELECT code AS dx_id, unnest(mapped_codes) AS icd_code FROM master_code WHERE category = 'dx'),
encounter_code AS (
    SELECT csn, pat_id, contact_date, icd_code
    FROM (SELECT pat_enc_csn_id AS csn, pat_id, contact_date, unnest(dx_ids) AS dx_id FROM pat_enc)
    JOIN dx_code USING (dx_id)
),
dx_event AS (
    SELECT * FROM (
        SELECT pat_id, date_of_entry AS event_time, icd_code FROM problem_list JOIN dx_code USING (dx_id)
        UNION SELECT pat_id, contact_date, icd_code FROM encounter_code
    ) WHERE pat_id IS NOT NULL AND event_time IS NOT NULL AND icd_code IS NOT NULL
),
dx_match AS (
    SELECT icd_code, rule_id, rule_set, feature
    FROM (SELECT DISTINCT icd_code FROM dx_event)
    JOIN code_rule ON (match_kind = 'exact' AND icd_code = match_text)
                   OR (match_kind = 'prefix' AND starts_with(icd_code, match_text))
),
risk_factor AS (
    SELECT DISTINCT csn, feature
    FROM delivery JOIN dx_event USING (pat_id) JOIN dx_match USING (icd_code)
    WHERE rule_set = 'diagnosis' AND event_time < contact_date
),
drug_order AS (
    SELECT o.*, o.pat_enc_csn_id AS csn, m.code_name AS medication_name, m.mapped_codes AS groupers,
           g.code AS generic_code, g.code_name AS generic_name, starts_with(g.code_name, 'oxytocin') AS is_oxytocin,
           CASE o.conc_name_c WHEN '37' THEN 100 WHEN '81' THEN 2 WHEN '83' THEN 0.06 ELSE 1 END AS factor
    FROM order_med o
    JOIN master_code m ON m.category = 'medication' AND m.code = o.medication_id
    JOIN master_code g ON g.category = 'generic' AND g.code = m.parent_code
),
drug_action AS (
    SELECT *, mar_action_c IN ('1', '6', '12', '13', '124') AS is_given,
           mar_action_c IN ('1', '6', '12', '13', '124', '7', '9', '114', '117', '143', '144', '145') AS is_starting
    FROM mar_admin_info
),
timed_action AS (
    SELECT *, lead(taken_time) OVER (PARTITION BY order_med_id ORDER BY taken_time, line_no) AS next_time
    FROM drug_action WHERE taken_time IS NOT NULL
),
timed_action_once AS (
    SELECT *, lead(taken_time) OVER (PARTITION BY order_med_id ORDER BY taken_time, line_no) AS next_time
    FROM (SELECT DISTINCT * FROM drug_action) WHERE taken_time IS NOT NULL
),
infusion AS (
    SELECT *, taken_time AS start_time, coalesce(next_time, order_end_time) AS end_time
    FROM timed_action_once JOIN drug_order USING (order_med_id)
    WHERE csn IS NOT NULL AND is_starting AND infusion_rate > 0 AND coalesce(next_time, order_end_time) > taken_time
),
blood_unit AS (
    SELECT csn, proc_id, scan.blood_unit_num AS unit_num, scan.blood_start_instant AS started
    FROM (
        SELECT pat_enc_csn_id AS csn, proc_id, unnest(blood_admin) AS scan
        FROM order_proc WHERE order_status_c <> '4' AND future_or_stand IS NULL
    )
),
cesarean_surgery AS (
    SELECT pat_id, surgery.log_id AS log_id, surgery.procedure_date AS procedure_date
    FROM (SELECT pat_id, unnest(or_logs) AS surgery FROM pat_enc)
    JOIN master_code ON category = 'or_proc' AND code = surgery.or_proc_id
    WHERE list_has_any(mapped_codes, ['59514', '59515', '59620'])
),
social_contact AS (
    SELECT h.pat_id, h.contact_date AS contacted, h.hx_csn_id,
           e.code_name AS education_level, t.code_name AS tobacco_use, u.code_name AS drug_use
    FROM pat_history h
    LEFT JOIN master_code e ON e.category = 'edu_level' AND e.code = h.social.edu_level_c
    LEFT JOIN master_code t ON t.category = 'smoking' AND t.code = h.social.smoking_tob_use_c
    LEFT JOIN master_code u ON u.category = 'yes_no' AND u.code = h.social.ill_drug_user_c
    WHERE h.social IS NOT NULL
)
