(
    SELECT *, NULL::DATE AS load_date FROM trade_order_events
    UNION
    SELECT * FROM trade_order_loads
)
