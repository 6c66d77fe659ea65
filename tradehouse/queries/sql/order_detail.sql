SELECT order_id, user_id, sku_id, sku_name, category_name, brand_name, dt AS k1, sku_num,
    split_original_amount, split_activity_amount, split_coupon_amount, split_total_amount
FROM trade_order_events LEFT JOIN sku_info USING (sku_id)
