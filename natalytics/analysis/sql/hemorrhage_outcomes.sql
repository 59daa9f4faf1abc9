WITH evidence AS (
    SELECT csn, recorded_loss,
           (SELECT sum(round(num))::BIGINT FROM chart_once c
            WHERE c.csn = d.csn AND is_loss AND entry_time BETWEEN delivery_time AND day_later) AS charted_loss,
           (SELECT count(DISTINCT unit_num) FROM blood_unit u
            WHERE u.csn = d.csn AND proc_id = '58666' AND started BETWEEN delivery_time AND day_later) AS rbc_units,
           (SELECT count(*) > 0 FROM drug_order o JOIN drug_action USING (order_med_id)
            WHERE o.csn = d.csn AND generic_code IN ('1182', '1185', '957') AND is_given
              AND taken_time BETWEEN delivery_time AND day_later)::INT AS second_line,
           (csn IN (SELECT csn FROM encounter_code WHERE icd_code = 'O72.1'))::INT AS atony_coded
    FROM (SELECT *, delivery_time + INTERVAL 24 HOUR AS day_later FROM delivery) d
)
SELECT *, ((recorded_loss >= 1000 OR charted_loss >= 1000 OR rbc_units >= 1) IS TRUE)::INT AS all_cause,
       all_cause * greatest(second_line, atony_coded) AS atonic
FROM evidence
