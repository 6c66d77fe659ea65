SELECT user_id,
    row_number() OVER (PARTITION BY user_id ORDER BY event_time DESC, event_id DESC)::INTEGER
        AS recency_rank,
    event_id, order_id, sku_id, event_time, split_total_amount
FROM trade_order_events
QUALIFY recency_rank <= 3
