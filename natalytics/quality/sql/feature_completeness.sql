-- uses: delivery_feature_matrix
WITH cell AS (
    SELECT * FROM (
        SELECT csn, ifnull(strftime(delivery_time, '%Y-%m'), 'unknown') AS delivery_month, COLUMNS(* EXCLUDE (csn))::VARCHAR
        FROM delivery_feature_matrix
    ) UNPIVOT INCLUDE NULLS (content FOR column_name IN (COLUMNS(* EXCLUDE (csn, delivery_month))))
),
per_delivery AS (
    SELECT column_name, delivery_month, count(content) > 0 AS has_value, count(*) > 1 AS varies
    FROM (SELECT DISTINCT * FROM cell) GROUP BY column_name, delivery_month, csn
)
SELECT column_name, delivery_month, count(*) AS deliveries, count(*) FILTER (has_value) AS filled,
       filled / deliveries AS filled_share, count(*) FILTER (varies) AS varying_deliveries
FROM per_delivery GROUP BY column_name, delivery_month
