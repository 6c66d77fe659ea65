WITH buyers AS (
    SELECT recent_days, brand_name, user_id, count(DISTINCT order_id) AS orders
    FROM trade_order_events JOIN sku_info USING (sku_id) {{join_ranges}}
    GROUP BY ALL
)
SELECT recent_days, brand_name, count(*) AS order_user_count,
    count(*) FILTER (orders > 1) AS repeat_user_count,
    repeat_user_count / order_user_count AS repurchase_rate
FROM buyers
GROUP BY recent_days, brand_name
