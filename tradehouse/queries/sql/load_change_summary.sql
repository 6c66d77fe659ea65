WITH versions AS (
    SELECT event_id, load_date, updated_at,
        row(*COLUMNS(* EXCLUDE (updated_at, load_date))) AS event,
        row_number() OVER (PARTITION BY event_id ORDER BY load_date NULLS FIRST) AS version_no
    FROM {{event_versions}}
)
SELECT loaded.load_date,
    count(*) FILTER (stored.event_id IS NULL) AS new_events,
    count(*) FILTER (stored.event <> loaded.event) AS changed_events,
    count(*) FILTER (stored.event = loaded.event) AS unchanged_events,
    count(*) FILTER (stored.event <> loaded.event AND stored.updated_at > loaded.updated_at)
        AS stale_events
FROM versions loaded
LEFT JOIN versions stored
    ON stored.event_id = loaded.event_id AND stored.version_no = loaded.version_no - 1
WHERE loaded.load_date IS NOT NULL
GROUP BY loaded.load_date
