SELECT date_trunc('hour', event_time) AS hour_start, {{metrics}}
FROM {{topic_events}}
WHERE event_time IS NOT NULL
GROUP BY hour_start
