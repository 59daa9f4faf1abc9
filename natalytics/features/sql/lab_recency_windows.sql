WITH pair AS (
    SELECT csn, analyte, unnest(['9 months', '1 month', '24 hours']) AS lookback,
           unnest([date_diff('month', order_inst, delivery_time) <= 9, date_diff('month', order_inst, delivery_time) <= 1,
                   date_diff('hour', order_inst, delivery_time) <= 24]) AS by_boundary,
           unnest([delivery_time < order_inst + INTERVAL 10 MONTH, delivery_time < order_inst + INTERVAL 2 MONTH,
                   delivery_time < order_inst + INTERVAL 25 HOUR]) AS by_elapsed
    FROM delivery_result JOIN component_analyte USING (component_id)
    WHERE order_inst <= delivery_time
)
SELECT analyte, lookback, count(*) FILTER (by_boundary) AS boundary_pairs, count(*) FILTER (by_elapsed) AS elapsed_pairs,
       count(DISTINCT csn) FILTER (by_boundary) AS boundary_deliveries,
       count(DISTINCT csn) FILTER (by_elapsed) AS elapsed_deliveries
FROM pair GROUP BY analyte, lookback
