WITH records AS {{topic_events}},
firsts AS (SELECT DISTINCT ON (event_id) * FROM records ORDER BY record_offset),
refunds AS (SELECT DISTINCT ON (event_id) * FROM records WHERE is_refund = 1 ORDER BY record_offset)
SELECT event_id, refunds.order_id, refunds.user_id, refunds.split_total_amount,
    firsts.appended_at AS first_seen_at, refunds.appended_at AS refund_seen_at,
    date_sub('millisecond', firsts.appended_at, refunds.appended_at) AS delay_ms
FROM firsts JOIN refunds USING (event_id)
WHERE firsts.is_refund = 0
