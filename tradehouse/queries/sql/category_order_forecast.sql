-- Every column but the forecast.
WITH lines AS (SELECT * FROM trade_order_events JOIN sku_info USING (sku_id)),
category_days AS (
    SELECT category_name, DATE '2026-06-24' + unnest(range(1, 8))::INTEGER AS dt
    FROM (SELECT DISTINCT category_name FROM lines WHERE dt <= DATE '2026-06-24')
)
SELECT category_name, dt, count(DISTINCT order_id) AS actual_orders
FROM category_days LEFT JOIN lines USING (category_name, dt)
GROUP BY ALL
