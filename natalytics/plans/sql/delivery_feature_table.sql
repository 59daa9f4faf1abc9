-- uses: delivery_feature_matrix
WITH first_birth AS (
    SELECT * FROM delivery_details QUALIFY delivery_episode_id = min(delivery_episode_id) OVER (PARTITION BY csn)
),
lowest AS (
    SELECT csn,
           first(pp_hemoglobin ORDER BY TRY_CAST(pp_hemoglobin AS DOUBLE), pp_hemoglobin)
               FILTER (regexp_full_match(pp_hemoglobin, ' *[+-]?[0-9]{1,9}(\.[0-9]{1,6})? *')) AS pp_hemoglobin,
           first(pp_hematocrit ORDER BY TRY_CAST(pp_hematocrit AS DOUBLE), pp_hematocrit)
               FILTER (regexp_full_match(pp_hematocrit, ' *[+-]?[0-9]{1,9}(\.[0-9]{1,6})? *')) AS pp_hematocrit
    FROM postpartum_labs GROUP BY csn
)
SELECT DISTINCT m.* REPLACE (
    b.placenta_removal AS placenta_removal, b.induction AS induction, b.augmentation AS augmentation,
    b.ob_del_1st_stage_hr AS ob_del_1st_stage_hr, b.ob_del_1st_stage_m AS ob_del_1st_stage_m,
    b.ob_del_2nd_stage_hr AS ob_del_2nd_stage_hr, b.ob_del_2nd_stage_m AS ob_del_2nd_stage_m,
    b.episiotomy AS episiotomy, b.lacerations AS lacerations,
    max(delivery_breech) OVER births AS delivery_breech, max(spontaneous_labor) OVER births AS spontaneous_labor,
    max(epidural_analgesia) OVER births AS epidural_analgesia, max(instrumented) OVER births AS instrumented,
    max(cesarean_delivery) OVER births AS cesarean_delivery, max(general_anesthesia) OVER births AS general_anesthesia,
    l.pp_hemoglobin AS pp_hemoglobin, l.pp_hematocrit AS pp_hematocrit
)
FROM delivery_feature_matrix m JOIN first_birth b ON b.csn = m.csn LEFT JOIN lowest l ON l.csn = m.csn
WINDOW births AS (PARTITION BY m.csn)
