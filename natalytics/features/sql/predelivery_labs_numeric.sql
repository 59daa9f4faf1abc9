WITH kept AS (
    SELECT * FROM delivery_result
    WHERE order_inst <= delivery_time AND date_diff('month', order_inst, delivery_time) <= 1
    QUALIFY row_number() OVER (PARTITION BY csn, component_id ORDER BY order_inst DESC, order_proc_id DESC, line_no DESC) = 1
)
SELECT csn, analyte, count(*) AS components, max(ord_value) AS text_max, min(num) AS number_min, max(num) AS number_max,
       (max(num) IS NOT NULL AND max(num) IS DISTINCT FROM first(num ORDER BY ord_value DESC NULLS LAST))::INT AS misleading
FROM kept JOIN component_analyte USING (component_id)
WHERE analyte <> 'glucose' OR date_diff('hour', order_inst, delivery_time) <= 24
GROUP BY csn, analyte
