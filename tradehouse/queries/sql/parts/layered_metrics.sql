-- An order counts once for each buyer and day.
sum(split_total_amount)::DECIMAL(16, 2) AS order_total_amount,
count(DISTINCT (order_id, user_id, lines.dt)) AS order_count,
count(DISTINCT user_id) AS order_user_count,
count(DISTINCT (order_id, user_id, lines.dt)) FILTER (is_refund = 1) AS order_refund_count,
count(DISTINCT user_id) FILTER (is_refund = 1) AS order_refund_user_count,
{{average}}
