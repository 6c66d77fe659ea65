WITH booked AS (
    SELECT DISTINCT recent_days, order_id, user_id, dt FROM trade_order_events {{join_ranges}}
),
sent AS (
    SELECT DISTINCT recent_days, order_id FROM {{topic_events}} {{join_ranges}}
    WHERE order_id IS NOT NULL
),
marks (recent_days, order_id, mark) AS (
    SELECT recent_days, order_id, 'offline' FROM booked
    UNION ALL SELECT *, 'realtime' FROM sent
    UNION ALL SELECT *, 'extra' FROM (FROM sent EXCEPT SELECT recent_days, order_id FROM booked)
    UNION ALL SELECT *, 'missing' FROM (SELECT recent_days, order_id FROM booked EXCEPT FROM sent)
)
SELECT recent_days,
    count(*) FILTER (mark = 'offline') AS offline_order_count,
    count(*) FILTER (mark = 'realtime') AS realtime_order_count,
    count(*) FILTER (mark = 'extra') AS extra_orders,
    count(*) FILTER (mark = 'missing') AS missing_orders,
    offline_order_count - count(DISTINCT order_id) FILTER (mark = 'offline') AS repeated_counts
FROM marks
GROUP BY recent_days
