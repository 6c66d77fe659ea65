SELECT greatest(appended_at::DATE - dt, 0)::INTEGER AS days_late, count(*) AS event_count,
    coalesce(sum(split_total_amount), 0)::DECIMAL(16, 2) AS order_total_amount
FROM (SELECT DISTINCT ON (event_id) * FROM {{topic_events}} ORDER BY record_offset)
WHERE dt IS NOT NULL
GROUP BY days_late
