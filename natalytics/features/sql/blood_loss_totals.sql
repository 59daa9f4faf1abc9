SELECT csn, d.pat_id,
       sum(if(flo_meas_id = '1020001201', round(num), 0))::BIGINT AS iu_tamponade_output,
       sum(if(flo_meas_id = '1020006075', round(num), 0))::BIGINT AS satellite_tbl,
       sum(if(flo_meas_id = '1028605', round(num), 0))::BIGINT AS bc_tbl,
       sum(if(flo_meas_id = '1221', round(num), 0))::BIGINT AS ebl,
       sum(if(flo_meas_id = '25204', round(num), 0))::BIGINT AS volume_removed,
       sum(if(flo_meas_id = '8605', round(num), 0))::BIGINT AS tbl
FROM delivery d JOIN chart USING (csn)
WHERE is_loss OR flo_meas_id IN ('1020001201', '25204')
GROUP BY csn, d.pat_id
