WITH sides AS (
    SELECT 'expected' AS side, recent_days, {{metrics}}
    FROM trade_order_events RIGHT {{join_ranges}}
    GROUP BY recent_days
    UNION ALL
    SELECT 'actual', recent_days, {{metrics}}
    FROM {{decoded_lines}} RIGHT {{join_ranges}}
    GROUP BY recent_days
),
figures AS (
    SELECT *
    FROM (SELECT side, recent_days, COLUMNS('order')::DECIMAL(20, 2) FROM sides)
    UNPIVOT INCLUDE NULLS (figure FOR metric_name IN (COLUMNS('order')))
)
SELECT recent_days, metric_name,
    max(figure) FILTER (side = 'expected') AS expected_value,
    max(figure) FILTER (side = 'actual') AS actual_value,
    expected_value IS NOT DISTINCT FROM actual_value AS is_match
FROM figures
GROUP BY recent_days, metric_name
