event_id, order_id, user_id, sku_id, event_time, dt, sku_num, split_original_amount,
split_activity_amount, split_coupon_amount, split_total_amount, is_refund::INTEGER AS is_refund
