offline.order_total_amount AS offline_gmv, realtime.order_total_amount AS realtime_gmv,
offline.order_count AS offline_order_count, realtime.order_count AS realtime_order_count,
offline.order_user_count AS offline_user_count, realtime.order_user_count AS realtime_user_count,
offline.order_refund_count AS offline_refund_count,
realtime.order_refund_count AS realtime_refund_count,
offline.order_refund_user_count AS offline_refund_user_count,
realtime.order_refund_user_count AS realtime_refund_user_count,
offline.avg_order_amount AS offline_avg_order_amount,
realtime.avg_order_amount AS realtime_avg_order_amount,
CASE
    WHEN realtime.order_count IS NULL THEN 'MISSING_REALTIME'
    WHEN offline_gmv = realtime_gmv
        AND offline_order_count = realtime_order_count
        AND offline_user_count = realtime_user_count
        AND offline_refund_count = realtime_refund_count
        AND offline_refund_user_count = realtime_refund_user_count
        AND offline_avg_order_amount = realtime_avg_order_amount THEN 'PASS'
    ELSE 'FAIL'
END AS compare_status
