WITH differences AS (SELECT event_id, compare_status FROM ({{reconcile_events}}))
SELECT if(compare_status = 'FAIL', '-U', '-D') AS row_kind, {{event_columns}}
FROM {{latest_records}} JOIN differences USING (event_id)
UNION ALL
SELECT if(compare_status = 'FAIL', '+U', '+I'), {{event_columns}}
FROM trade_order_events JOIN differences USING (event_id)
