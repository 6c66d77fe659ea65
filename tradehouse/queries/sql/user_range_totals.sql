SELECT user_id, recent_days,
    coalesce(sum(split_total_amount) FILTER (age < recent_days), 0)::DECIMAL(16, 2)
        AS order_total_amount,
    count(DISTINCT (order_id, dt)) FILTER (age < recent_days) AS order_count,
    count(DISTINCT (order_id, dt)) FILTER (age < recent_days AND is_refund = 1)
        AS order_refund_count
FROM (
    SELECT *, DATE '2026-07-01' - dt AS age, unnest([1, 7, 30])::BIGINT AS recent_days
    FROM trade_order_events
    WHERE dt {{in_last_30_days}}
)
GROUP BY ALL
