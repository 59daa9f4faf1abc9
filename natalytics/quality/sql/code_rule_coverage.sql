WITH hit AS (SELECT rule_id, icd_code, count(*) OVER (PARTITION BY rule_set, feature, icd_code) = 1 AS sole FROM dx_match),
caught AS (SELECT * FROM hit JOIN dx_event USING (icd_code))
SELECT rule_id, rule_set, feature, match_kind, match_text, count(icd_code) AS event_count,
       count(DISTINCT pat_id) AS patients, count(DISTINCT icd_code) AS codes,
       count(DISTINCT icd_code) FILTER (sole) AS sole_codes,
       CASE WHEN codes = 0 THEN 'dead' WHEN sole_codes = 0 THEN 'redundant' ELSE 'needed' END AS verdict
FROM code_rule LEFT JOIN caught USING (rule_id)
WHERE rule_set IN ('diagnosis', 'phenotype')
GROUP BY rule_id, rule_set, feature, match_kind, match_text
