SELECT dt, category_name,
    sum(split_original_amount)::DECIMAL(16, 2) AS original_amount,
    sum(split_activity_amount)::DECIMAL(16, 2) AS activity_amount,
    sum(split_coupon_amount)::DECIMAL(16, 2) AS coupon_amount,
    sum(split_total_amount)::DECIMAL(16, 2) AS order_total_amount,
    count(DISTINCT order_id) FILTER (split_activity_amount > 0) AS activity_orders,
    count(DISTINCT order_id) FILTER (split_coupon_amount > 0) AS coupon_orders,
    (activity_amount + coupon_amount) / nullif(original_amount, 0) AS discount_rate
FROM trade_order_events LEFT JOIN sku_info USING (sku_id)
GROUP BY dt, category_name
