WITH lines AS (SELECT * FROM trade_order_events JOIN sku_info USING (sku_id)),
category_days AS (
    SELECT category_name, unnest((SELECT list(anchor) FROM {{calendar}})) AS dt
    FROM (SELECT DISTINCT category_name FROM lines)
),
daily AS (
    SELECT category_name, dt, coalesce(sum(split_total_amount), 0)::DECIMAL(16, 2) AS amount
    FROM category_days LEFT JOIN lines USING (category_name, dt)
    GROUP BY ALL
),
histories AS (
    SELECT *, list_sort(list(amount) OVER (
        PARTITION BY category_name ORDER BY dt ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING
    )) AS history
    FROM daily
),
medians AS (
    SELECT *, ((history[14] + history[15]) * 0.5)::DECIMAL(20, 4) AS median_amount
    FROM histories
    WHERE len(history) = 28
),
spreads AS (
    SELECT *, list_sort(list_transform(history, lambda x: abs(x - median_amount))) AS distances
    FROM medians
)
SELECT category_name, dt, amount AS order_total_amount, median_amount,
    ((distances[14] + distances[15]) * 0.5)::DECIMAL(20, 4) AS median_deviation,
    if(amount > median_amount, 'high', 'low') AS direction
FROM spreads
WHERE median_deviation > 0 AND abs(amount - median_amount) > 5 * median_deviation
