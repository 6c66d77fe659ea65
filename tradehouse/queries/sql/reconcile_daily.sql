SELECT dt, {{compared_metrics}}
FROM (SELECT dt, {{layered_metrics}} FROM trade_order_events lines GROUP BY dt) offline
LEFT JOIN (SELECT dt, {{metrics}} FROM {{topic_events}} GROUP BY dt) realtime USING (dt)
