SELECT {{event_columns}} FROM trade_order_events
