SELECT {{event_columns}}, NULL::DATE AS load_date FROM trade_order_events
UNION ALL
SELECT {{event_columns}}, load_date FROM trade_order_loads
