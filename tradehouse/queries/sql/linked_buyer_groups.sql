WITH RECURSIVE buyers AS (SELECT DISTINCT order_id, user_id FROM trade_order_events),
links AS (
    SELECT order_id, a.user_id, b.user_id AS other_id
    FROM buyers a JOIN buyers b USING (order_id)
    WHERE a.user_id <> b.user_id
),
reached (user_id, origin) AS (
    SELECT user_id, user_id FROM links GROUP BY user_id HAVING user_id < min(other_id)
    UNION
    SELECT other_id, origin FROM reached JOIN links USING (user_id)
),
members AS (SELECT user_id, min(origin) AS group_id FROM reached GROUP BY user_id),
totals AS (
    SELECT group_id, count(DISTINCT user_id) AS group_size,
        count(DISTINCT order_id) AS shared_orders
    FROM members JOIN links USING (user_id)
    GROUP BY group_id
)
SELECT * FROM members JOIN totals USING (group_id)
