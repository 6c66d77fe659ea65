SELECT DATE '2026-07-01' AS dt, recent_days, {{metrics}}
FROM trade_order_events {{join_ranges}}
GROUP BY recent_days
