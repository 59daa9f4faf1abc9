WITH flag AS (
    SELECT feature, (recorded_loss >= 1000)::INT AS bled, bool_or(event_time < contact_date) IS NOT TRUE AS is_new
    FROM delivery JOIN dx_event USING (pat_id) JOIN dx_match USING (icd_code)
    WHERE rule_set = 'diagnosis' AND event_time < delivery_time
    GROUP BY csn, feature, recorded_loss
)
SELECT feature, count(*) AS flagged, count(*) FILTER (is_new) AS new_in_stay, new_in_stay / flagged AS new_share,
       avg(bled) FILTER (NOT is_new) AS rate_if_known, avg(bled) FILTER (is_new) AS rate_if_new
FROM flag GROUP BY feature
