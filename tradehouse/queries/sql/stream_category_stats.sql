SELECT recent_days, category_name, {{metrics}}
FROM {{topic_events}} LEFT JOIN sku_info USING (sku_id) {{join_ranges}}
GROUP BY recent_days, category_name
