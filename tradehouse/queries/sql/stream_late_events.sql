WITH records AS (
    SELECT *, greatest(appended_at::DATE - dt, 0) AS delay FROM {{topic_events}} {{join_ranges}}
),
marked AS (
    SELECT *,
        min(delay) OVER (PARTITION BY recent_days, order_id) > 0 AS order_only_late,
        min(delay) OVER (PARTITION BY recent_days, user_id) > 0 AS user_only_late
    FROM records
)
SELECT recent_days, count(*) AS record_count,
    coalesce(sum(split_total_amount), 0)::DECIMAL(16, 2) AS order_total_amount,
    count(*) FILTER (delay > 0) AS late_records,
    coalesce(sum(split_total_amount) FILTER (delay > 0), 0)::DECIMAL(16, 2) AS late_amount,
    count(DISTINCT order_id) FILTER (order_only_late) AS late_only_orders,
    count(DISTINCT user_id) FILTER (user_only_late) AS late_only_users,
    max(delay)::INTEGER AS max_days_late
FROM marked
GROUP BY recent_days
