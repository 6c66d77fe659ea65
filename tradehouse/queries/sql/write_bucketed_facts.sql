SELECT order_id, count(*) AS line_count, sum(sku_num)::BIGINT AS unit_count,
    sum(split_total_amount)::DECIMAL(16, 2) AS order_total_amount,
    count(*) FILTER (is_refund = 1) AS refunded_lines, min(dt) AS first_dt, max(dt) AS last_dt
FROM trade_order_events
GROUP BY order_id
