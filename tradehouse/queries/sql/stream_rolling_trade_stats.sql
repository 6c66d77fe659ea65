WITH ranged AS (SELECT *, unnest([1, 7, 30])::BIGINT AS recent_days FROM {{topic_events}}),
anchored AS (SELECT *, dt + unnest(range(recent_days))::INTEGER AS anchor FROM ranged)
SELECT anchor AS dt, recent_days, {{metrics}}
FROM anchored
WHERE anchor IS NOT NULL
GROUP BY anchor, recent_days
