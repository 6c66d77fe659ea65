SELECT order_id, count(DISTINCT (user_id, dt)) AS times_counted,
    count(DISTINCT (user_id, dt)) FILTER (is_refund = 1) AS refund_times_counted,
    count(DISTINCT dt) AS day_count, count(DISTINCT user_id) AS user_count,
    min(dt) AS first_dt, max(dt) AS last_dt,
    sum(split_total_amount)::DECIMAL(16, 2) AS order_total_amount
FROM trade_order_events
GROUP BY order_id
HAVING times_counted > 1
