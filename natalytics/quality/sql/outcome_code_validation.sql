WITH line AS (
    SELECT threshold_ml, unnest(['cesarean', 'other']) AS delivery_mode FROM (SELECT unnest([500, 1000, 1500]) AS threshold_ml)
),
tested AS (
    SELECT *, csn IN (SELECT csn FROM encounter_code WHERE starts_with(icd_code, 'O72.')) AS coded FROM delivery_with_mode
)
SELECT threshold_ml, delivery_mode,
       count(*) FILTER (coded AND recorded_loss >= threshold_ml) AS true_pos,
       count(*) FILTER (coded AND recorded_loss < threshold_ml) AS false_pos,
       count(*) FILTER (NOT coded AND recorded_loss >= threshold_ml) AS false_neg,
       count(*) FILTER (NOT coded AND recorded_loss < threshold_ml) AS true_neg,
       true_pos / nullif(true_pos + false_neg, 0) AS sensitivity, true_neg / nullif(true_neg + false_pos, 0) AS specificity,
       true_pos / nullif(true_pos + false_pos, 0) AS ppv
FROM line LEFT JOIN tested USING (delivery_mode)
GROUP BY threshold_ml, delivery_mode
