WITH sales AS (
    SELECT recent_days, sku_id,
        coalesce(sum(split_total_amount), 0)::DECIMAL(16, 2) AS order_total_amount,
        coalesce(sum(sku_num), 0)::BIGINT AS unit_count
    FROM {{topic_events}} {{join_ranges}}
    WHERE sku_id IS NOT NULL
    GROUP BY ALL
)
SELECT recent_days,
    row_number() OVER (PARTITION BY recent_days ORDER BY order_total_amount DESC, sku_id)::INTEGER
        AS sales_rank,
    sku_id, sku_name, order_total_amount, unit_count
FROM sales LEFT JOIN sku_info USING (sku_id)
QUALIFY sales_rank <= 10
