WITH running AS (
    SELECT csn, entry_time, (sum(round(num)) OVER stay)::BIGINT AS total, row_number() OVER stay AS place
    FROM chart_once WHERE is_loss AND csn IS NOT NULL AND entry_time IS NOT NULL AND round(num) > 0
    WINDOW stay AS (PARTITION BY csn ORDER BY entry_time, fsd_id, line_no)
)
SELECT csn, level_ml, min(entry_time) AS alert_time, min(total) AS loss_at_alert, min(place) AS entries
FROM (SELECT *, unnest([500, 1000, 1500]) AS level_ml FROM running)
WHERE total >= level_ml
GROUP BY csn, level_ml
