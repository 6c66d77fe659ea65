SELECT user_id, min(dt) AS first_dt, max(dt) AS last_dt,
    (DATE '2026-07-01' - max(dt))::INTEGER AS days_since_last,
    count(DISTINCT dt) AS active_days, count(DISTINCT order_id) AS order_count,
    count(DISTINCT order_id) FILTER (is_refund = 1) AS order_refund_count,
    sum(split_total_amount)::DECIMAL(16, 2) AS order_total_amount,
    coalesce(sum(split_total_amount) FILTER (is_refund = 1), 0)::DECIMAL(16, 2) AS refunded_amount
FROM trade_order_events
WHERE dt <= DATE '2026-07-01'
GROUP BY user_id
