WITH portion AS (
    SELECT csn, entry_time, round(num) AS ml, sum(round(num)) OVER (PARTITION BY csn ORDER BY entry_time) AS lost
    FROM chart_once JOIN delivery USING (csn)
    WHERE is_loss AND round(num) > 0 AND entry_time BETWEEN delivery_time AND delivery_time + INTERVAL 24 HOUR
),
bleed AS (
    SELECT csn, min(entry_time) AS onset_time, unnest(['second_line', 'txa', 'red_cells']) AS response
    FROM portion WHERE lost >= 1000 GROUP BY csn
),
treatment AS (
    SELECT csn, taken_time AS started, CASE WHEN generic_code IN ('1182', '1185', '957') THEN 'second_line'
                                            WHEN generic_code IN ('2263', '11854') THEN 'txa' END AS response
    FROM drug_order JOIN drug_action USING (order_med_id) WHERE is_given
    UNION ALL SELECT csn, min(started), 'red_cells' FROM blood_unit
    WHERE proc_id = '58666' AND unit_num IS NOT NULL GROUP BY csn, unit_num
),
first_treatment AS (
    SELECT csn, response, min(started) AS response_time FROM treatment JOIN delivery USING (csn)
    WHERE started BETWEEN delivery_time AND delivery_time + INTERVAL 24 HOUR GROUP BY csn, response
)
SELECT csn, response, onset_time, response_time, epoch(response_time - onset_time) / 60 AS minutes_after_onset,
       sum(ml * (entry_time <= response_time)::INT)::BIGINT AS loss_at_response
FROM bleed LEFT JOIN first_treatment USING (csn, response) JOIN portion USING (csn)
GROUP BY csn, response, onset_time, response_time
