SELECT dt, recent_days, {{compared_metrics}}
FROM ({{trade_stats_layered}}) offline
LEFT JOIN ({{trade_stats_realtime}}) realtime USING (dt, recent_days)
ORDER BY recent_days
