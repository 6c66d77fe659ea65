(
    SELECT unnest(generate_series(min(dt), max(dt), INTERVAL 1 DAY))::DATE AS anchor
    FROM trade_order_events
)
