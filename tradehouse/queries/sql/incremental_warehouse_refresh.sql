WITH anchors AS (SELECT DISTINCT load_date - 1 AS anchor FROM trade_order_loads),
lines AS (
    SELECT *
    FROM anchors JOIN {{event_versions}} ON load_date IS NULL OR load_date <= anchor + 1
    QUALIFY row_number() OVER (PARTITION BY anchor, event_id ORDER BY load_date DESC NULLS LAST) = 1
)
SELECT * FROM {{layered_report}}
