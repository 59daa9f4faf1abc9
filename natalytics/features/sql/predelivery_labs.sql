-- uses: predelivery_labs_numeric
SELECT csn, pat_id,
       max(text_max) FILTER (analyte = 'hemoglobin') AS hemoglobin,
       max(text_max) FILTER (analyte = 'hematocrit') AS hematocrit,
       max(text_max) FILTER (analyte = 'mch') AS mch,
       max(text_max) FILTER (analyte = 'mchc') AS mchc,
       max(text_max) FILTER (analyte = 'mcv') AS mcv,
       max(text_max) FILTER (analyte = 'rdwcv') AS rdwcv,
       max(text_max) FILTER (analyte = 'rdwsd') AS rdwsd,
       max(text_max) FILTER (analyte = 'wbc') AS wbc,
       max(text_max) FILTER (analyte = 'anc') AS anc,
       max(text_max) FILTER (analyte = 'platelet') AS platelet,
       max(text_max) FILTER (analyte = 'na') AS na,
       max(text_max) FILTER (analyte = 'k') AS k,
       max(text_max) FILTER (analyte = 'bicarb') AS bicarb,
       max(text_max) FILTER (analyte = 'cl') AS cl,
       max(text_max) FILTER (analyte = 'bun') AS bun,
       max(text_max) FILTER (analyte = 'creat') AS creat,
       max(text_max) FILTER (analyte = 'ast') AS ast,
       max(text_max) FILTER (analyte = 'alt') AS alt,
       max(text_max) FILTER (analyte = 'ap') AS ap,
       max(text_max) FILTER (analyte = 'bili') AS bili,
       max(text_max) FILTER (analyte = 'ca') AS ca,
       max(text_max) FILTER (analyte = 'ica') AS ica,
       max(text_max) FILTER (analyte = 'ldh') AS ldh,
       max(text_max) FILTER (analyte = 'uric_acid') AS uric_acid,
       max(text_max) FILTER (analyte = 'up24h') AS up24h,
       max(text_max) FILTER (analyte = 'glucose') AS glucose
FROM (
    SELECT DISTINCT csn, pat_id FROM delivery_result
    WHERE order_inst <= delivery_time AND date_diff('month', order_inst, delivery_time) <= 1
)
LEFT JOIN predelivery_labs_numeric USING (csn)
GROUP BY csn, pat_id
