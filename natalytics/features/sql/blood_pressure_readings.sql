SELECT fsd_id, line_no, unnest(['systolic', 'diastolic']) AS measure, csn, entry_time,
       unnest([round(systolic)::INT, round(diastolic)::INT]) AS reading
FROM chart_once WHERE flo_meas_id = '5'
