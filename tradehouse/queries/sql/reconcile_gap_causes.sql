WITH amounts AS (
    SELECT dt, split_total_amount AS amount, TRUE AS booked,
        if(event_id IN (SELECT event_id FROM {{topic_events}}), 'both', 'missing') AS cause
    FROM trade_order_events
    UNION ALL
    SELECT dt, split_total_amount, FALSE,
        CASE
            WHEN record_offset < max(record_offset) OVER (PARTITION BY event_id) THEN 'superseded'
            WHEN event_id IN (SELECT event_id FROM trade_order_events) THEN 'both'
            ELSE 'extra'
        END
    FROM {{topic_events}}
),
sums AS (
    SELECT recent_days,
        sum(amount) FILTER (booked) AS offline_gmv,
        sum(amount) FILTER (NOT booked) AS realtime_gmv,
        sum(amount) FILTER (cause = 'superseded') AS superseded_amount,
        sum(amount) FILTER (cause = 'extra') AS extra_amount,
        sum(amount) FILTER (cause = 'missing') AS missing_amount,
        sum(if(booked, -amount, amount)) FILTER (cause = 'both') AS changed_amount
    FROM amounts RIGHT {{join_ranges}}
    GROUP BY recent_days
)
SELECT recent_days, coalesce(COLUMNS(* EXCLUDE (recent_days)), 0)::DECIMAL(16, 2) FROM sums
