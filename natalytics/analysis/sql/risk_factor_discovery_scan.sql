-- uses: hemorrhage_outcomes
WITH known AS (SELECT csn, icd_code FROM delivery JOIN dx_event USING (pat_id) WHERE event_time < contact_date),
exposure AS (
    SELECT csn, 'code' AS kind, icd_code AS candidate FROM known
    UNION SELECT csn, 'category', left(icd_code, 3) FROM known
    UNION SELECT csn, 'drug', generic_code FROM delivery JOIN drug_order USING (csn) JOIN drug_action USING (order_med_id)
    WHERE is_given AND taken_time < delivery_time
),
labelled AS (
    SELECT *, count(*) OVER (PARTITION BY outcome) AS everyone, (sum(is_case) OVER (PARTITION BY outcome))::BIGINT AS cases
    FROM (SELECT csn, unnest(['all_cause', 'atonic']) AS outcome, unnest([all_cause, atonic]) AS is_case FROM hemorrhage_outcomes)
),
counted AS (
    SELECT outcome, kind, candidate, everyone, cases, count(*) AS exposed, sum(is_case)::BIGINT AS exposed_cases
    FROM exposure JOIN labelled USING (csn) GROUP BY ALL HAVING count(*) >= 5
),
tested AS (
    SELECT outcome, kind, candidate, exposed, exposed_cases, exposed * cases / everyone AS expected_cases,
           greatest(1e-300, sum(exp(
               lgamma(cases + 1) + lgamma(everyone - cases + 1) + lgamma(exposed + 1) + lgamma(everyone - exposed + 1)
               - lgamma(everyone + 1) - lgamma(hits + 1) - lgamma(cases - hits + 1) - lgamma(exposed - hits + 1)
               - lgamma(everyone - cases - exposed + hits + 1)
           ))) AS p_value
    FROM (SELECT *, unnest(range(exposed_cases, least(exposed, cases) + 1)) AS hits FROM counted) GROUP BY ALL
),
ranked AS (
    SELECT *, p_value * count(*) OVER (PARTITION BY outcome) / count(*) OVER (PARTITION BY outcome ORDER BY p_value) AS rate
    FROM tested
)
SELECT * EXCLUDE (rate), min(rate) OVER (PARTITION BY outcome ORDER BY p_value DESC) AS q_value FROM ranked
