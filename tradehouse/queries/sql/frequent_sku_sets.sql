WITH RECURSIVE members AS (SELECT DISTINCT order_id, sku_id FROM trade_order_events),
threshold AS (SELECT greatest(5, ceil(count(DISTINCT order_id) / 10000)) FROM members),
occurrences (order_id, skus) AS (
    SELECT order_id, [sku_id] FROM members
    UNION ALL
    SELECT order_id, list_append(skus, sku_id)
    FROM occurrences JOIN members USING (order_id)
    WHERE sku_id > skus[-1]
    QUALIFY count(*) OVER (PARTITION BY skus, sku_id) >= (FROM threshold)
)
SELECT array_to_string(skus, ',') AS sku_ids, len(skus)::INTEGER AS set_size,
    count(*) AS order_count
FROM occurrences
WHERE len(skus) > 1
GROUP BY skus
