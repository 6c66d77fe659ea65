SELECT event_id, 'amount_identity' AS rule_name, dt,
    split_total_amount::DECIMAL(18, 2) AS found_value,
    (split_original_amount - split_activity_amount - split_coupon_amount)::DECIMAL(18, 2)
        AS expected_value
FROM trade_order_events
WHERE found_value <> expected_value
UNION ALL
SELECT event_id, 'refund_flag', dt, is_refund, NULL
FROM trade_order_events
WHERE is_refund NOT IN (0, 1)
