SELECT pat_id, flo_meas_id, meas_value, entry_time, csn, fsd_id, line_no
FROM chart
WHERE flo_meas_id IN ('5', '6', '8', '9', '10', '11', '14', '301070', '301240')
  AND pat_id IS NOT NULL AND entry_time IS NOT NULL AND meas_value IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY pat_id, flo_meas_id ORDER BY entry_time DESC, fsd_id DESC, line_no DESC) = 1
