-- Every column but the write time.
SELECT *, 'spark_offline' AS source_system FROM ({{trade_stats_layered}})
