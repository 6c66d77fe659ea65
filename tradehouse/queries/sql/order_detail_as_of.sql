SELECT event_id, order_id, lines.sku_id, event_time, dt, split_total_amount,
    sku_name, category_name, brand_name, versions.updated_at AS sku_updated_at
FROM trade_order_events lines
ASOF LEFT JOIN {{sku_versions}} versions
    ON lines.sku_id = versions.sku_id AND event_time >= versions.updated_at
