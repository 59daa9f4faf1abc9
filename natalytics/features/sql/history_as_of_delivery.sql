SELECT d.csn, d.pat_id, s.contacted AS social_contact_date, s.education_level, s.tobacco_use, s.drug_use,
       h.ob.ob_gravidity AS ob_gravidity, h.ob.ob_parity AS ob_parity
FROM delivery d
LEFT JOIN social_contact s ON s.pat_id = d.pat_id AND s.contacted <= d.delivery_time
LEFT JOIN pat_history h ON h.pat_id = d.pat_id AND h.hx_link_enc_csn_id = d.csn AND h.ob IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY d.csn ORDER BY s.contacted DESC, s.hx_csn_id DESC, h.contact_date DESC NULLS LAST, h.hx_csn_id DESC
) = 1
