WITH question(factor, flo_meas_id, affirming) AS (
    VALUES ('polyhydramnios', '1020100685', ['Yes']), ('placental_abruption', '1020100691', ['Yes']),
           ('fetal_demise', '1020100831', ['Yes']), ('chorioamnionitis', '1020100683', ['Yes']),
           ('leiomyomas', '1020100682', ['Yes']), ('coagulopathy', '1020100678', ['Yes']),
           ('placenta_previa', '1020100688', ['Placenta previa', 'Low lying placenta'])
),
diagnosed AS (
    SELECT DISTINCT csn, feature AS factor, true AS found
    FROM delivery JOIN dx_event USING (pat_id) JOIN dx_match USING (icd_code)
    WHERE rule_set = 'diagnosis' AND event_time < delivery_time
),
assessed AS (
    SELECT factor, bool_or(list_contains(affirming, meas_value))::INT AS nurse, bool_or(found IS TRUE)::INT AS coder
    FROM delivery JOIN chart USING (csn) JOIN question USING (flo_meas_id) LEFT JOIN diagnosed USING (csn, factor)
    WHERE meas_value IS NOT NULL AND entry_time <= delivery_time
    GROUP BY csn, factor
),
tally AS (
    SELECT factor, count(*) FILTER (nurse + coder = 2) AS both_positive, count(*) FILTER (nurse > coder) AS checklist_only,
           count(*) FILTER (nurse < coder) AS diagnosis_only, count(*) FILTER (nurse + coder = 0) AS neither,
           avg((nurse = coder)::INT) AS agreement, avg(nurse) * avg(coder) + avg(1 - nurse) * avg(1 - coder) AS chance
    FROM question LEFT JOIN assessed USING (factor) GROUP BY factor
)
SELECT * EXCLUDE (chance), (agreement - chance) / nullif(1 - chance, 0) AS kappa FROM tally
