WITH records AS (SELECT *, appended_at::DATE <= dt + 1 AS accepted FROM {{topic_events}}),
business_days AS (
    SELECT dt, count(*) FILTER (NOT accepted) AS rejected_records
    FROM records
    WHERE dt IS NOT NULL
    GROUP BY dt
)
SELECT dt, {{metrics}}, rejected_records
FROM business_days LEFT JOIN (SELECT * FROM records WHERE accepted) USING (dt)
GROUP BY dt, rejected_records
