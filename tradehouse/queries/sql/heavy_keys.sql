SELECT key_column, key_value, count(*) AS estimated_lines,
    (SELECT count(*) FROM trade_order_events) AS total_lines
FROM trade_order_events UNPIVOT (key_value FOR key_column IN (user_id, sku_id, order_id))
GROUP BY key_column, key_value
HAVING estimated_lines * 100 >= (SELECT count(*) FROM trade_order_events)
