WITH dose AS (
    SELECT csn, dose_unit_c, sig,
           unnest([if(is_oxytocin, 'oxytocin', NULL), if(medication_id = '126576', 'magnesium', NULL),
                   CASE generic_code WHEN '1182' THEN 'methergine' WHEN '957' THEN 'cytotec' WHEN '1185' THEN 'hemabate' END]
           ) AS drug
    FROM delivery JOIN drug_order USING (csn) JOIN (SELECT DISTINCT * FROM drug_action) USING (order_med_id)
    WHERE is_starting AND infusion_rate IS NULL AND sig IS NOT NULL
)
SELECT drug, dose_unit_c, count(*) AS doses, count(DISTINCT csn) AS deliveries, min(sig) AS least_dose,
       max(sig) AS greatest_dose, count(*) / sum(count(*)) OVER (PARTITION BY drug) AS share
FROM dose WHERE drug IS NOT NULL GROUP BY drug, dose_unit_c
