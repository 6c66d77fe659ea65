WITH current_events AS (
    SELECT {{event_columns}} FROM {{latest_records}}
    UNION ALL
    SELECT {{event_columns}} FROM trade_order_events ANTI JOIN {{topic_events}} USING (event_id)
)
SELECT dt, {{metrics}} FROM current_events WHERE dt IS NOT NULL GROUP BY dt
