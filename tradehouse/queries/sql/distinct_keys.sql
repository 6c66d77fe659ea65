WITH lines AS (SELECT * FROM trade_order_events WHERE dt {{in_last_30_days}}),
ids (id_kind, id_value) AS (
    SELECT 'order', order_id FROM lines
    UNION SELECT 'user', user_id FROM lines
    UNION SELECT 'refund_order', order_id FROM lines WHERE is_refund = 1
    UNION SELECT 'refund_user', user_id FROM lines WHERE is_refund = 1
)
SELECT *, row_number() OVER (PARTITION BY id_kind ORDER BY id_value) AS id_position FROM ids
