WITH paired AS (
    SELECT event_id, record_offset, a.event_id IS NULL AS only_realtime, concat_ws(',',
        if(a.order_id = b.order_id, NULL, 'order_id'),
        if(a.user_id = b.user_id, NULL, 'user_id'),
        if(a.sku_id = b.sku_id, NULL, 'sku_id'),
        if(date_trunc('second', a.event_time) = date_trunc('second', b.event_time),
            NULL, 'event_time'),
        if(a.dt = b.dt, NULL, 'dt'),
        if(a.sku_num = b.sku_num, NULL, 'sku_num'),
        if(a.split_original_amount = b.split_original_amount, NULL, 'split_original_amount'),
        if(a.split_activity_amount = b.split_activity_amount, NULL, 'split_activity_amount'),
        if(a.split_coupon_amount = b.split_coupon_amount, NULL, 'split_coupon_amount'),
        if(a.split_total_amount = b.split_total_amount, NULL, 'split_total_amount'),
        if(a.is_refund = b.is_refund, NULL, 'is_refund')
    ) AS differing
    FROM trade_order_events a FULL JOIN {{latest_records}} b USING (event_id)
    WHERE a.dt {{in_last_30_days}} OR b.dt {{in_last_30_days}}
)
SELECT event_id,
    CASE
        WHEN record_offset IS NULL THEN 'MISSING_REALTIME'
        WHEN only_realtime THEN 'MISSING_OFFLINE'
        ELSE 'FAIL'
    END AS compare_status,
    if(compare_status = 'FAIL', differing, NULL) AS differing_fields,
    record_offset
FROM paired
WHERE differing <> ''
