SELECT * FROM (
    SELECT csn, unnest([
        if(delivery_time IS NULL, 'no_delivery_time', NULL),
        if(hosp_admsn_time IS NULL, 'no_admission_time', NULL),
        if(hosp_disch_time < hosp_admsn_time, 'discharge_before_admission', NULL),
        if(delivery_time < hosp_admsn_time OR delivery_time > hosp_disch_time, 'birth_outside_stay', NULL),
        if(age < 12 OR age > 60, 'implausible_age', NULL),
        if(gestation < 140 OR gestation > 308, 'implausible_gestation', NULL),
        if(recorded_loss IS NULL, 'no_recorded_loss', NULL),
        if(births > 1, 'several_births', NULL),
        if(losses > 1, 'conflicting_loss', NULL),
        if(deliveries > 1, 'repeat_patient', NULL)
    ]) AS finding, pat_id
    FROM delivery
    JOIN (SELECT csn, count(*) AS births, count(DISTINCT ob_del_blood_loss) AS losses FROM study_birth GROUP BY csn) USING (csn)
    JOIN (SELECT pat_id, count(*) AS deliveries FROM delivery GROUP BY pat_id) USING (pat_id)
) WHERE finding IS NOT NULL
