(
    WITH members AS (SELECT DISTINCT order_id, sku_id FROM trade_order_events)
    SELECT a.sku_id, b.sku_id AS other_id, count(*) AS shared_orders
    FROM members a JOIN members b ON a.order_id = b.order_id AND a.sku_id <> b.sku_id
    GROUP BY ALL
)
