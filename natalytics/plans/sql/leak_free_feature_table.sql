-- uses: strict_prior_cesareans prior_admissions history_as_of_delivery blood_type_before_delivery
WITH reported AS (SELECT * FROM delivery_result WHERE result_date <= delivery_time),
last_result AS (
    SELECT * FROM reported WHERE order_inst <= delivery_time AND date_diff('month', order_inst, delivery_time) <= 1
    QUALIFY row_number() OVER (PARTITION BY csn, component_id ORDER BY order_inst DESC, order_proc_id DESC, line_no DESC) = 1
),
analyte_value AS (
    SELECT csn, analyte, max(num) AS num FROM last_result JOIN component_analyte USING (component_id)
    WHERE analyte <> 'glucose' OR date_diff('hour', order_inst, delivery_time) <= 24 GROUP BY csn, analyte
),
analytes AS (SELECT csn, map_from_entries(list((analyte, num))) AS labs FROM analyte_value GROUP BY csn),
rh AS (
    SELECT csn, max(CASE
        WHEN component_id IN ('13421', '2519', '2513', '2521', '1511222', '1631699')
            THEN CASE left(ord_value, 3) WHEN 'NEG' THEN 'Negative' WHEN 'POS' THEN 'Positive' END
        WHEN component_id IS DISTINCT FROM '13413' THEN NULL
        WHEN ends_with(ord_value, 'N') OR (contains(ord_value, 'NEG') AND NOT contains(ord_value, 'GEL')) THEN 'Negative'
        WHEN ends_with(ord_value, 'P') OR contains(ord_value, 'POS') THEN 'Positive' END) AS rh_factor
    FROM reported GROUP BY csn
),
obstetric AS (
    SELECT csn, (h.ob.ob_premature > preterm)::INT AS prior_preterm_birth
    FROM delivery d JOIN pat_history h ON h.pat_id = d.pat_id AND h.hx_link_enc_csn_id = d.csn AND h.ob IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY csn ORDER BY h.contact_date DESC NULLS LAST, h.hx_csn_id DESC) = 1
),
factors AS (SELECT csn, list(feature ORDER BY feature) AS features FROM risk_factor GROUP BY csn)
SELECT csn, prior_cesareans AS prior_cd, (csn IN (SELECT csn FROM prior_admissions))::INT AS prior_hosp,
       m.code_name AS marital_status, education_level, tobacco_use, drug_use,
       if(ob_parity < 1, 0, ob_parity - 1) AS ob_parity, prior_preterm_birth, blood_type, rh_factor,
       labs['hemoglobin'] AS hemoglobin, labs['hematocrit'] AS hematocrit, labs['mch'] AS mch, labs['mchc'] AS mchc,
       labs['mcv'] AS mcv, labs['rdwcv'] AS rdwcv, labs['rdwsd'] AS rdwsd, labs['wbc'] AS wbc, labs['anc'] AS anc,
       labs['platelet'] AS platelet, labs['na'] AS na, labs['k'] AS k, labs['bicarb'] AS bicarb, labs['cl'] AS cl,
       labs['bun'] AS bun, labs['creat'] AS creat, labs['ast'] AS ast, labs['alt'] AS alt, labs['ap'] AS ap,
       labs['bili'] AS bili, labs['ca'] AS ca, labs['glucose'] AS max_glucose,
       if(list_contains(features, 'prior_hemorrhage'), 1, 0) AS prior_hemorrhage, ifnull(features, []) AS risk_factors
FROM history_as_of_delivery JOIN strict_prior_cesareans USING (csn) JOIN blood_type_before_delivery USING (csn)
JOIN patient USING (pat_id)
LEFT JOIN master_code m ON m.category = 'marital_status' AND m.code = marital_status_c
LEFT JOIN analytes USING (csn) LEFT JOIN rh USING (csn) LEFT JOIN obstetric USING (csn) LEFT JOIN factors USING (csn)
