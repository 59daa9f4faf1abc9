WITH started AS (
    SELECT csn, min(taken_time) AS first_time,
           CASE WHEN is_oxytocin THEN 'oxytocin' WHEN generic_code = '1182' THEN 'methergine'
                WHEN generic_code = '957' THEN 'cytotec' WHEN generic_code = '1185' THEN 'hemabate'
                WHEN generic_code IN ('2263', '11854') THEN 'txa' END AS drug
    FROM delivery JOIN drug_order USING (csn) JOIN drug_action USING (order_med_id)
    WHERE is_starting AND taken_time BETWEEN delivery_time AND delivery_time + INTERVAL 24 HOUR AND drug IS NOT NULL
    GROUP BY csn, drug
),
ladder AS (
    SELECT ifnull(string_agg(drug, '>' ORDER BY first_time, drug), 'none') AS drug_sequence, recorded_loss,
           (epoch_us(max(first_time)) - epoch_us(delivery_time)) / 6e7 AS minutes_to_last
    FROM delivery LEFT JOIN started USING (csn) WHERE delivery_time IS NOT NULL
    GROUP BY csn, recorded_loss, delivery_time
)
SELECT drug_sequence, count(*) AS deliveries, count(*) FILTER (recorded_loss >= 1000) AS cases,
       avg(minutes_to_last) AS mean_minutes_to_last
FROM ladder GROUP BY drug_sequence
