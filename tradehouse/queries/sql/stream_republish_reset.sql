WITH records AS (
    SELECT 1 AS log_no, [record_offset] AS place, {{event_columns}} FROM {{topic_events}}
    UNION ALL
    SELECT 2, [file_id, line_no], {{json_values}}
    FROM (SELECT *, payload::JSON AS record FROM ({{publish_events}}))
),
runs AS (FROM (VALUES (1, 1, 1), (2, 1, 2), (3, 2, 2)) AS runs(run_no, first_log, last_log)),
kept AS (FROM runs JOIN records ON log_no BETWEEN first_log AND last_log),
events AS (
    FROM kept
    QUALIFY row_number() OVER (PARTITION BY run_no, event_id ORDER BY log_no DESC, place DESC) = 1
),
refunds AS (
    FROM kept WHERE is_refund = 1
    QUALIFY row_number() OVER (PARTITION BY run_no, event_id ORDER BY log_no DESC, place DESC) = 1
),
reports AS (
    SELECT run_no, recent_days, {{metrics}} FROM kept {{join_ranges}}
    WHERE log_no = last_log GROUP BY run_no, recent_days
)
SELECT run_no, unnest(['ods_events', 'dwd_detail']) AS sink_name, count(event_id) AS row_count,
    sum(split_total_amount)::DECIMAL(16, 2) AS amount_sum, count(DISTINCT order_id) AS order_sum
FROM runs LEFT JOIN events USING (run_no) GROUP BY run_no
UNION ALL
SELECT run_no, 'dwd_refunds', count(event_id), NULL, count(DISTINCT order_id)
FROM runs LEFT JOIN refunds USING (run_no) GROUP BY run_no
UNION ALL
SELECT run_no, unnest(['dws_ranges', 'ads_report', 'serving_report']), count(recent_days),
    sum(order_total_amount)::DECIMAL(16, 2), sum(order_count)::BIGINT
FROM runs LEFT JOIN reports USING (run_no) GROUP BY run_no
