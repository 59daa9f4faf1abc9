WITH checked AS (
    SELECT 'flowsheet_meas' AS source_table, flo_meas_id AS code, meas_value AS raw_value,
           if(flo_meas_id = '5', systolic IS NULL OR diastolic IS NULL, num IS NULL) AS unreadable
    FROM chart_once
    WHERE is_loss OR flo_meas_id IN ('5', '6', '8', '9', '10', '11', '14', '301070', '301240', '25204', '1020001201')
    UNION ALL
    SELECT 'order_results', component_id, ord_value, num IS NULL
    FROM result_once WHERE component_id IN (SELECT component_id FROM component_analyte)
)
SELECT source_table, code, raw_value, count(*) AS occurrences,
       count(*) / sum(count(*)) OVER (PARTITION BY source_table, code) AS share
FROM checked WHERE raw_value IS NOT NULL
GROUP BY source_table, code, raw_value, unreadable
QUALIFY unreadable
