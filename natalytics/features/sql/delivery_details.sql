WITH birth AS (SELECT * FROM birth_record WHERE csn IN (SELECT csn FROM delivery)),
coded AS (
    SELECT summary_block_id, 'induction' AS category, unnest(induction_c) AS code FROM birth
    UNION ALL SELECT summary_block_id, 'augmentation', unnest(augmentation_c) FROM birth
    UNION ALL SELECT summary_block_id, 'placenta_removal', unnest(placenta_removal_c) FROM birth
    UNION ALL SELECT summary_block_id, 'presentation', unnest(presentation_c) FROM birth
    UNION ALL SELECT summary_block_id, 'episiotomy', unnest(episiotomy_c) FROM birth
    UNION ALL SELECT summary_block_id, 'laceration', unnest(laceration_c) FROM birth
    UNION ALL SELECT summary_block_id, 'anesthesia', unnest(anesthesia_c) FROM birth
    UNION ALL SELECT summary_block_id, 'delivery_type', ob_del_deliv_meth_c FROM birth
),
listed AS (
    SELECT summary_block_id, category, string_agg(code_name, ';' ORDER BY code_name) AS names
    FROM coded JOIN master_code USING (category, code) GROUP BY summary_block_id, category
)
SELECT summary_block_id AS delivery_episode_id, csn, pat_id,
       max(names) FILTER (category = 'delivery_type') AS delivery_method,
       max(names) FILTER (category = 'induction') AS induction,
       max(names) FILTER (category = 'augmentation') AS augmentation,
       max(names) FILTER (category = 'placenta_removal') AS placenta_removal,
       max(names) FILTER (category = 'presentation') AS presentation,
       max(names) FILTER (category = 'episiotomy') AS episiotomy,
       max(names) FILTER (category = 'laceration') AS lacerations,
       max(names) FILTER (category = 'anesthesia') AS anesthesia_type,
       ob_del_1st_stage_hr, ob_del_1st_stage_m, ob_del_2nd_stage_hr, ob_del_2nd_stage_m, ob_del_3rd_stage_m
FROM birth LEFT JOIN listed USING (summary_block_id)
GROUP BY ALL
