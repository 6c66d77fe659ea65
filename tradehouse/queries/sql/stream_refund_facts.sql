SELECT event_id, order_id, user_id, event_time, dt, 1::BIGINT AS refund_count
FROM {{topic_events}}
WHERE is_refund = 1
QUALIFY record_offset = max(record_offset) OVER (PARTITION BY event_id)
