SELECT event_id, count(*) AS record_count,
    count(DISTINCT (
        order_id, user_id, sku_id, event_time, dt, sku_num, split_original_amount,
        split_activity_amount, split_coupon_amount, split_total_amount, is_refund
    )) AS version_count,
    min(record_offset) AS first_offset, max(record_offset) AS last_offset
FROM {{topic_events}}
GROUP BY event_id
HAVING record_count > 1
