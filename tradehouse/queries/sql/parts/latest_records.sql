(
    SELECT * FROM {{topic_events}}
    QUALIFY record_offset = max(record_offset) OVER (PARTITION BY event_id)
)
