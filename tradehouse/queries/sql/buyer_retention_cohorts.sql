WITH cohorts AS (
    SELECT user_id, date_trunc('week', min(dt))::DATE AS cohort_week
    FROM trade_order_events
    GROUP BY user_id
),
sized AS (SELECT *, count(*) OVER (PARTITION BY cohort_week) AS cohort_size FROM cohorts)
SELECT cohort_week, ((dt - cohort_week) // 7)::INTEGER AS weeks_since, cohort_size,
    count(DISTINCT user_id) AS active_users,
    sum(split_total_amount)::DECIMAL(16, 2) AS order_total_amount,
    active_users / cohort_size AS retention_rate
FROM trade_order_events JOIN sized USING (user_id)
GROUP BY cohort_week, weeks_since, cohort_size
