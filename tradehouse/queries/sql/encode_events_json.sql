SELECT event_id, concat(
    '{"event_id":', event_id, ',"order_id":', order_id, ',"user_id":', user_id,
    ',"sku_id":', sku_id, ',"event_time":"', strftime(event_time, '%Y-%m-%d %H:%M:%S'),
    '","dt":"', dt, '","sku_num":', sku_num, ',"split_original_amount":', split_original_amount,
    ',"split_activity_amount":', split_activity_amount,
    ',"split_coupon_amount":', split_coupon_amount, ',"split_total_amount":', split_total_amount,
    ',"is_refund":', is_refund, '}'
) AS payload
FROM trade_order_events
