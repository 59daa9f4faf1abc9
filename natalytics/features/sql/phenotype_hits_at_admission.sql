WITH folded_code AS (
    SELECT DISTINCT icd_code,
           translate(trim(icd_code, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS code
    FROM dx_event
),
folded_rule AS (
    SELECT feature, match_kind,
           translate(trim(match_text, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS wanted
    FROM code_rule WHERE rule_set = 'phenotype'
),
hit AS (
    SELECT DISTINCT icd_code, code, feature
    FROM folded_code
    JOIN folded_rule ON (match_kind = 'exact' AND code = wanted) OR (match_kind = 'prefix' AND starts_with(code, wanted))
)
SELECT csn, feature, count(DISTINCT code) AS codes, min(event_time) AS first_time, max(event_time) AS last_time
FROM delivery JOIN dx_event USING (pat_id) JOIN hit USING (icd_code)
WHERE event_time < contact_date
GROUP BY csn, feature
