SELECT sku_id, count(*) AS line_count, count(DISTINCT order_id) AS order_count,
    sum(split_total_amount)::DECIMAL(16, 2) AS order_total_amount,
    min(dt) AS first_dt, max(dt) AS last_dt,
    sku_id IN (SELECT sku_id FROM sku_info_loads) AS found_in_loads
FROM trade_order_events
WHERE sku_id NOT IN (SELECT sku_id FROM sku_info)
GROUP BY sku_id
