SELECT anchor AS dt, recent_days, {{metrics}}
FROM (SELECT anchor, unnest([1, 7, 30])::BIGINT AS recent_days FROM {{calendar}})
JOIN trade_order_events lines ON anchor - lines.dt BETWEEN 0 AND recent_days - 1
GROUP BY anchor, recent_days
