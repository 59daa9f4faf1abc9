SELECT d.pat_id, d.csn, d.delivery_time, h.contact_date, h.ob.ob_gravidity AS ob_gravidity,
       ifnull(h.ob.ob_parity, 0) - 1 AS ob_parity, ifnull(h.ob.ob_premature, 0) - d.preterm AS ob_premature
FROM delivery d
LEFT JOIN pat_history h ON h.pat_id = d.pat_id AND h.hx_link_enc_csn_id = d.csn AND h.ob IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY d.pat_id ORDER BY h.contact_date DESC NULLS LAST, h.hx_csn_id DESC NULLS LAST, d.csn
) = 1
