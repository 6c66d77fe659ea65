SELECT DATE '2026-07-01' AS dt, recent_days, {{metrics}}
FROM {{latest_records}} {{join_ranges}}
GROUP BY recent_days
