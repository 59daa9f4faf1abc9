WITH typing AS (
    SELECT *, component_id IN ('1810065', '2512', '13413') AS has_group,
           component_id IN ('13421', '2519', '2513', '2521', '1511222', '1631699') AS is_rh
    FROM delivery_result
)
SELECT csn, pat_id, max(nullif(regexp_extract(ord_value, '^(AB|A|B|O)'), '')) FILTER (has_group) AS blood_type,
       max(CASE WHEN is_rh THEN CASE left(ord_value, 3) WHEN 'NEG' THEN 'Negative' WHEN 'POS' THEN 'Positive' END
                WHEN component_id <> '13413' THEN NULL
                WHEN ends_with(ord_value, 'N') OR (contains(ord_value, 'NEG') AND NOT contains(ord_value, 'GEL')) THEN 'Negative'
                WHEN ends_with(ord_value, 'P') OR contains(ord_value, 'POS') THEN 'Positive' END) AS rh_factor
FROM typing WHERE has_group OR is_rh
GROUP BY csn, pat_id
