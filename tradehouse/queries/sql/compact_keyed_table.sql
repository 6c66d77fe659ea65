SELECT {{event_columns}}, record_offset
FROM {{topic_events}}
WHERE appended_at < DATE '2026-06-25'
QUALIFY record_offset = max(record_offset) OVER (PARTITION BY event_id)
