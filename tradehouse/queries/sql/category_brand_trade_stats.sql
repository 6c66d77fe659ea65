SELECT recent_days,
    CASE grouping(category_name, brand_name)
        WHEN 0 THEN 'brand' WHEN 1 THEN 'category' ELSE 'total'
    END AS group_level,
    category_name, brand_name, {{metrics}}
FROM trade_order_events LEFT JOIN sku_info USING (sku_id) {{join_ranges}}
GROUP BY recent_days, ROLLUP (category_name, brand_name)
