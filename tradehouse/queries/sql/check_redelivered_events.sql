WITH published AS (
    SELECT *, max(file_id) OVER (PARTITION BY event_id) AS kept_file_id
    FROM {{decoded_lines}} SEMI JOIN ({{publish_events}}) USING (file_id)
)
SELECT event_id, count(DISTINCT file_id) AS file_count, min(file_id) AS first_file_id,
    max(file_id) AS last_file_id,
    coalesce(sum(split_total_amount) FILTER (file_id < kept_file_id), 0)::DECIMAL(16, 2)
        AS surplus_amount
FROM published
GROUP BY event_id
HAVING file_count > 1
