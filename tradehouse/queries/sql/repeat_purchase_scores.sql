-- Every column but the probability.
SELECT user_id, bool_or(dt {{in_last_30_days}}) AS purchased
FROM trade_order_events
GROUP BY user_id
HAVING min(dt) <= DATE '2026-06-01'
