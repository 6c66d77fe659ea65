WITH published AS (
    SELECT {{json_values}} FROM (SELECT payload::JSON AS record FROM ({{publish_events}}))
),
realtime AS (SELECT recent_days, {{metrics}} FROM published {{join_ranges}} GROUP BY recent_days),
compared AS (
    SELECT dt, recent_days, {{compared_metrics}}
    FROM ({{trade_stats_layered}}) offline LEFT JOIN realtime USING (recent_days)
),
shown AS (
    SELECT dt, recent_days, compare_status, coalesce(COLUMNS('^(offline|realtime)_')::TEXT, 'NULL')
    FROM compared
)
SELECT dt, recent_days, compare_status,
    concat(
        dt, ' recent_days=', recent_days, ' gmv=', offline_gmv, '/', realtime_gmv,
        ' orders=', offline_order_count, '/', realtime_order_count,
        ' users=', offline_user_count, '/', realtime_user_count,
        ' refunds=', offline_refund_count, '/', realtime_refund_count,
        ' refund_users=', offline_refund_user_count, '/', realtime_refund_user_count,
        ' avg_order=', offline_avg_order_amount, '/', realtime_avg_order_amount,
        ' status=', compare_status
    ) AS report_line,
    bool_and(compare_status = 'PASS') OVER ()
        AND EXISTS (SELECT 1 FROM published WHERE is_refund = 1) AS accepted
FROM shown
