-- Every column but the write time.
SELECT DATE '2026-07-01' AS dt, recent_days, {{metrics}}, 'spark_realtime' AS source_system
FROM {{topic_events}} {{join_ranges}}
GROUP BY recent_days
