SELECT user_id, DATE '2026-07-01' AS k1,
    count(DISTINCT (order_id, dt)) FILTER (dt >= DATE '2026-06-25') AS order_refund_count_7d,
    count(DISTINCT (order_id, dt)) AS order_refund_count_30d
FROM trade_order_events
WHERE is_refund = 1 AND dt {{in_last_30_days}}
GROUP BY user_id
