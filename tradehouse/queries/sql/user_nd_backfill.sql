SELECT user_id, anchor AS k1,
    count(DISTINCT (order_id, dt)) FILTER (anchor - dt < 7) AS order_count_7d,
    coalesce(sum(split_total_amount) FILTER (anchor - dt < 7), 0)::DECIMAL(16, 2)
        AS order_total_amount_7d,
    count(DISTINCT (order_id, dt)) FILTER (anchor - dt < 7 AND is_refund = 1)
        AS order_refund_count_7d,
    count(DISTINCT (order_id, dt)) AS order_count_30d,
    sum(split_total_amount)::DECIMAL(16, 2) AS order_total_amount_30d,
    count(DISTINCT (order_id, dt)) FILTER (is_refund = 1) AS order_refund_count_30d
FROM {{calendar}} JOIN trade_order_events ON anchor - dt BETWEEN 0 AND 29
GROUP BY user_id, anchor
