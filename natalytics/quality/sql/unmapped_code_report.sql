WITH uncovered AS (
    SELECT 'component' AS code_kind, component_id AS code FROM result_once ANTI JOIN component_analyte USING (component_id)
    UNION ALL SELECT 'medication', medication_id FROM order_med ANTI JOIN drug_order USING (order_med_id)
    UNION ALL SELECT 'action', mar_action_c FROM (SELECT DISTINCT * FROM drug_action) WHERE NOT is_starting
    UNION ALL
    SELECT 'concentration', conc_name_c FROM order_med
    WHERE conc_name_c NOT IN ('37', '81', '83')
      AND order_med_id IN (SELECT order_med_id FROM mar_admin_info WHERE infusion_rate IS NOT NULL)
    UNION ALL
    SELECT 'diagnosis', dx_id FROM (SELECT DISTINCT pat_enc_csn_id, unnest(dx_ids) AS dx_id FROM pat_enc)
    WHERE dx_id NOT IN (SELECT dx_id FROM dx_code WHERE icd_code IS NOT NULL)
)
SELECT code_kind, code, count(*) AS uses, (rank() OVER (PARTITION BY code_kind ORDER BY count(*) DESC))::INT AS use_rank
FROM uncovered WHERE code IS NOT NULL
GROUP BY code_kind, code
