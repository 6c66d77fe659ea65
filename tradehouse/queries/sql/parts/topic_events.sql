(
    SELECT record_offset, appended_at, {{json_values}}
    FROM (SELECT *, payload::JSON AS record FROM trade_order_topic)
)
