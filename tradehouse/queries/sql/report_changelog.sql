WITH records AS (SELECT * FROM {{topic_events}} {{join_ranges}}),
commits AS (SELECT DISTINCT recent_days, appended_at::DATE AS commit_day FROM records),
images AS (
    SELECT commit_day, DATE '2026-07-01' AS dt, recent_days, {{metrics}}
    FROM commits JOIN records USING (recent_days)
    WHERE appended_at::DATE <= commit_day
    GROUP BY commit_day, recent_days
)
SELECT commit_day,
    if(commit_day = min(commit_day) OVER (PARTITION BY recent_days), '+I', '+U') AS row_kind,
    * EXCLUDE (commit_day)
FROM images
UNION ALL
SELECT lead(commit_day) OVER (PARTITION BY recent_days ORDER BY commit_day) AS replaced_on, '-U',
    * EXCLUDE (commit_day)
FROM images
QUALIFY replaced_on IS NOT NULL
