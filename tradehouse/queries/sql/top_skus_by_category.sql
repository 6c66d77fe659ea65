WITH sales AS (
    SELECT category_name, sku_id, sku_name, sum(sku_num)::BIGINT AS unit_count, {{metrics}}
    FROM trade_order_events JOIN sku_info USING (sku_id)
    WHERE dt {{in_last_30_days}}
    GROUP BY category_name, sku_id, sku_name
)
SELECT category_name,
    row_number() OVER (PARTITION BY category_name ORDER BY order_total_amount DESC, sku_id)::INTEGER
        AS sales_rank,
    sku_id, sku_name, order_total_amount, unit_count, order_count, order_user_count,
    order_refund_count
FROM sales
QUALIFY sales_rank <= 10
