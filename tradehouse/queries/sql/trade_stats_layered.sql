WITH anchors AS (SELECT DATE '2026-07-01' AS anchor),
lines AS (SELECT DATE '2026-07-01' AS anchor, * FROM trade_order_events)
SELECT * FROM {{layered_report}}
