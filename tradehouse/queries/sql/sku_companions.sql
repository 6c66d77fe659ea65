WITH sold AS (
    SELECT sku_id, count(DISTINCT order_id) AS orders FROM trade_order_events GROUP BY sku_id
)
SELECT pairs.sku_id,
    row_number() OVER (PARTITION BY pairs.sku_id ORDER BY shared_orders DESC, other_id)::INTEGER
        AS companion_rank,
    other_id AS companion_sku_id, shared_orders, shared_orders / own.orders AS confidence,
    confidence * (SELECT count(DISTINCT order_id) FROM trade_order_events) / other.orders AS lift
FROM {{basket_pairs}} pairs
JOIN sold own ON own.sku_id = pairs.sku_id
JOIN sold other ON other.sku_id = other_id
QUALIFY companion_rank <= 5
