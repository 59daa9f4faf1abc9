WITH anchor AS (
    SELECT user_id, min(ts) AS anchor_ts FROM events
    WHERE event_type = 'purchase' AND ts >= DATE '2024-01-10' GROUP BY user_id
),
related AS (
    SELECT user_id, anchor_ts, ts, event_id, event_type, if(isfinite(value), value, NULL) AS amount,
           date_diff('hour', anchor_ts, ts) AS hours_after, ts <= anchor_ts AND isfinite(value) AS known
    FROM anchor JOIN events USING (user_id)
)
SELECT user_id, anchor_ts,
       first(amount ORDER BY ts, event_id, amount) FILTER (known AND event_type = 'view') AS first_view,
       last(amount ORDER BY ts, event_id, amount) FILTER (known AND event_type = 'view') AS last_view,
       min(amount) FILTER (known AND event_type = 'view') AS min_view,
       max(amount) FILTER (known AND event_type = 'view') AS max_view,
       coalesce(last_view, last(amount ORDER BY ts, event_id, amount) FILTER (known AND event_type = 'click')) AS recent_value,
       (count(*) FILTER (event_type = 'error' AND ts <= anchor_ts AND hours_after >= -24) > 0)::INT AS recent_error,
       count(*) FILTER (event_type = 'purchase' AND hours_after BETWEEN 4 AND 48) AS later_purchases,
       ifnull(sum(amount) FILTER (event_type = 'purchase' AND hours_after BETWEEN 4 AND 48), 0) AS later_value
FROM related GROUP BY user_id, anchor_ts
