SELECT unnest(['ods_events', 'dwd_detail']) AS sink_name, count(*) AS row_count,
    sum(split_total_amount)::DECIMAL(16, 2) AS amount_sum, count(DISTINCT order_id) AS order_sum
FROM {{latest_records}}
UNION ALL
SELECT 'dwd_refunds', count(*), NULL, count(DISTINCT order_id) FROM ({{stream_refund_facts}})
UNION ALL
SELECT unnest(['dws_ranges', 'ads_report', 'serving_report']), count(*),
    sum(order_total_amount)::DECIMAL(16, 2), sum(order_count)::BIGINT
FROM ({{trade_stats_realtime}})
