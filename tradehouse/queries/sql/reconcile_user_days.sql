WITH lines AS (
    SELECT 'offline' AS side, {{event_columns}} FROM trade_order_events
    UNION ALL
    SELECT 'realtime', {{event_columns}} FROM {{topic_events}}
),
sides AS (
    SELECT side, user_id, dt, {
        'gmv': sum(split_total_amount)::DECIMAL(16, 2),
        'orders': count(DISTINCT order_id),
        'refunds': count(DISTINCT order_id) FILTER (is_refund = 1)
    } AS figures
    FROM lines
    WHERE dt {{in_last_30_days}}
    GROUP BY side, user_id, dt
),
paired AS (
    SELECT user_id, dt,
        any_value(figures) FILTER (side = 'offline') AS offline,
        any_value(figures) FILTER (side = 'realtime') AS realtime
    FROM sides
    GROUP BY user_id, dt
)
SELECT user_id, dt, offline.gmv AS offline_gmv, realtime.gmv AS realtime_gmv,
    offline.orders AS offline_order_count, realtime.orders AS realtime_order_count,
    offline.refunds AS offline_refund_count, realtime.refunds AS realtime_refund_count,
    CASE
        WHEN realtime IS NULL THEN 'MISSING_REALTIME'
        WHEN offline IS NULL THEN 'MISSING_OFFLINE'
        ELSE 'FAIL'
    END AS compare_status
FROM paired
WHERE offline IS DISTINCT FROM realtime
