WITH visits AS (
    SELECT *, k1 - lag(k1) OVER (PARTITION BY user_id ORDER BY k1) AS gap FROM ({{user_orders_1d}})
)
SELECT k1 AS dt,
    CASE WHEN gap IS NULL THEN 'new' WHEN gap > 30 THEN 'won_back' ELSE 'regular' END AS buyer_type,
    count(*) AS order_user_count, sum(order_count_1d)::BIGINT AS order_count,
    sum(order_total_amount_1d)::DECIMAL(16, 2) AS order_total_amount
FROM visits
GROUP BY ALL
