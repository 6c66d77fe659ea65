SELECT user_id, DATE '2026-07-01' AS k1,
    count(DISTINCT (order_id, dt)) FILTER (dt >= DATE '2026-06-25') AS order_count_7d,
    coalesce(sum(split_total_amount) FILTER (dt >= DATE '2026-06-25'), 0)::DECIMAL(16, 2)
        AS order_total_amount_7d,
    count(DISTINCT (order_id, dt)) AS order_count_30d,
    sum(split_total_amount)::DECIMAL(16, 2) AS order_total_amount_30d
FROM trade_order_events
WHERE dt {{in_last_30_days}}
GROUP BY user_id
