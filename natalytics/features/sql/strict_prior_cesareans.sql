SELECT csn, count(DISTINCT log_id) FILTER (days_ago > 0) AS prior_cesareans,
       count(DISTINCT log_id) FILTER (days_ago = 0) AS same_day_cesareans,
       (min(days_ago) FILTER (days_ago > 0 AND log_id IS NOT NULL))::INT AS days_since_last
FROM (
    SELECT csn, log_id, delivery_time::DATE - procedure_date::DATE AS days_ago
    FROM delivery LEFT JOIN cesarean_surgery USING (pat_id)
)
GROUP BY csn
