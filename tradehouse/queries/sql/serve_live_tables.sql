WITH readings AS (SELECT unnest([1, 2]) AS reading_no),
arrived AS (
    FROM readings JOIN {{topic_events}} ON reading_no = 2 OR appended_at < DATE '2026-06-25'
),
events AS (
    SELECT reading_no, recent_days, count(*) AS lines, sum(split_total_amount) AS amount
    FROM (
        FROM arrived
        QUALIFY record_offset = max(record_offset) OVER (PARTITION BY reading_no, event_id)
    ) {{join_ranges}}
    GROUP BY reading_no, recent_days
),
refunds AS (
    SELECT reading_no, recent_days, count(*) AS refunded
    FROM (
        FROM arrived WHERE is_refund = 1
        QUALIFY record_offset = max(record_offset) OVER (PARTITION BY reading_no, event_id)
    ) {{join_ranges}}
    GROUP BY reading_no, recent_days
),
realtime AS (
    SELECT reading_no, recent_days, {{metrics}} FROM arrived {{join_ranges}}
    GROUP BY reading_no, recent_days
),
compared AS (
    SELECT reading_no, recent_days, {{compared_metrics}}
    FROM (SELECT unnest([1, 2]) AS reading_no, * FROM ({{trade_stats_layered}})) offline
    LEFT JOIN realtime USING (reading_no, recent_days)
)
SELECT reading_no, recent_days, coalesce(lines, 0) AS ods_rows, coalesce(lines, 0) AS detail_rows,
    coalesce(refunded, 0) AS refund_rows, amount::DECIMAL(16, 2) AS detail_gmv,
    realtime_gmv AS dws_gmv, realtime_gmv AS ads_gmv, realtime_gmv AS serving_gmv, offline_gmv,
    compare_status
FROM compared
LEFT JOIN events USING (reading_no, recent_days)
LEFT JOIN refunds USING (reading_no, recent_days)
