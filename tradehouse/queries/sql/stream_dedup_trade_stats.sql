WITH first_records AS (
    SELECT * FROM {{topic_events}}
    QUALIFY record_offset = min(record_offset) OVER (PARTITION BY event_id)
)
SELECT DATE '2026-07-01' AS dt, recent_days, {{metrics}}
FROM first_records {{join_ranges}}
GROUP BY recent_days
