SELECT user_id, dt AS k1, count(DISTINCT order_id) AS order_refund_count_1d
FROM trade_order_events
WHERE is_refund = 1
GROUP BY ALL
