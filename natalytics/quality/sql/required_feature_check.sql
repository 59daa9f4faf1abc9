WITH required AS (
    SELECT 'diagnosis' AS rule_set, true AS is_required, unnest([
        'prior_hemorrhage', 'prior_atonic_hemorrhage', 'chronic_hypertension', 'gest_hypertension', 'pree_nosf',
        'pree_sf', 'eclampsia', 'hellp', 'chronic_dm', 'gest_dm', 'anemia', 'obesity', 'leiomyomas',
        'polyhydramnios', 'multiple_gest', 'placenta_previa', 'placental_abruption', 'placenta_accreta',
        'placenta_increta', 'placenta_percreta', 'antepartum_hemorrhage', 'fetal_demise', 'chorioamnionitis',
        'art', 'small_for_gest_age', 'large_for_gest_age', 'seizure_disorder', 'tobacco_use', 'drug_use',
        'heart_disease', 'thyroid_disease', 'renal_disease', 'asthma', 'depression', 'gi_disease',
        'thrombocytopenia', 'coagulopathy', 'breech', 'prom', 'gbs'
    ]) AS feature
    UNION ALL SELECT 'lab', true, unnest([
        'hemoglobin', 'hematocrit', 'mch', 'mchc', 'mcv', 'rdwcv', 'rdwsd', 'wbc', 'anc', 'platelet', 'na', 'k',
        'bicarb', 'cl', 'bun', 'creat', 'ast', 'alt', 'ap', 'bili', 'ca', 'ica', 'ldh', 'uric_acid', 'up24h',
        'glucose'
    ])
),
ruled AS (
    SELECT rule_set, feature, count(*) FILTER (match_kind IN ('exact', 'prefix')) AS rule_count
    FROM code_rule WHERE rule_set IN ('diagnosis', 'lab') GROUP BY rule_set, feature
),
used AS (
    SELECT rule_set, feature, icd_code AS code, event_time AS used_at
    FROM dx_event JOIN (SELECT DISTINCT icd_code, rule_set, feature FROM dx_match) USING (icd_code)
    WHERE rule_set = 'diagnosis'
    UNION ALL SELECT 'lab', analyte, component_id, result_date FROM result_once JOIN component_analyte USING (component_id)
)
SELECT rule_set, feature, ifnull(rule_count, 0) AS rules, count(code) AS uses, count(DISTINCT code) AS codes,
       max(used_at) AS last_used,
       CASE WHEN is_required IS NULL THEN 'not_required' WHEN ifnull(rule_count, 0) = 0 THEN 'no_rules'
            WHEN count(code) = 0 THEN 'no_match' ELSE 'ok' END AS status
FROM required FULL JOIN ruled USING (rule_set, feature) LEFT JOIN used USING (rule_set, feature)
GROUP BY rule_set, feature, is_required, rule_count
