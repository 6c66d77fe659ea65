SELECT order_id, user_id, dt AS k1, 1::BIGINT AS refund_count
FROM trade_order_events
WHERE is_refund = 1
