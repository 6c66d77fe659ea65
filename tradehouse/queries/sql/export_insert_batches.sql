WITH tuples (table_name, row_key, tuple) AS (
    SELECT 'ods.ods_trade_order_event_offline', event_id, concat_ws(
        ',', event_id, order_id, user_id, sku_id, strftime(event_time, '''%Y-%m-%d %H:%M:%S'''),
        strftime(dt, '''%Y-%m-%d'''), sku_num, split_original_amount, split_activity_amount,
        split_coupon_amount, split_total_amount, is_refund
    )
    FROM trade_order_events
    UNION ALL
    SELECT 'dim.dim_sku_info', sku_id, sku_id || ',' || array_to_string(list_transform(
        [sku_name, category_name, brand_name], lambda t: '''' || replace(t, '''', '''''') || ''''
    ), ',')
    FROM sku_info
)
SELECT table_name, row_key // 1000 - (row_key % 1000 < 0)::INTEGER AS chunk_no,
    count(*) AS row_count,
    'INSERT INTO ' || table_name || ' VALUES (' || string_agg(tuple, '),(' ORDER BY row_key) || ');'
        AS load_sql
FROM tuples
GROUP BY table_name, chunk_no
