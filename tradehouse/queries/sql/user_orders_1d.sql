SELECT user_id, dt AS k1,
    count(DISTINCT order_id) AS order_count_1d,
    sum(sku_num)::BIGINT AS order_num_1d,
    sum(split_original_amount)::DECIMAL(16, 2) AS order_original_amount_1d,
    sum(split_activity_amount)::DECIMAL(16, 2) AS activity_reduce_amount_1d,
    sum(split_coupon_amount)::DECIMAL(16, 2) AS coupon_reduce_amount_1d,
    sum(split_total_amount)::DECIMAL(16, 2) AS order_total_amount_1d
FROM trade_order_events
GROUP BY ALL
