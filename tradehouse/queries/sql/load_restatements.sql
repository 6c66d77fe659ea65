SELECT load_date, dt, sum(step)::BIGINT AS line_change,
    sum(if(is_refund = 1, step, 0))::BIGINT AS refunded_line_change,
    sum(step * split_total_amount)::DECIMAL(16, 2) AS amount_change
FROM (SELECT *, if(row_kind = '-U', -1, 1) AS step FROM ({{changelog_lookup}}))
GROUP BY load_date, dt
HAVING line_change <> 0 OR refunded_line_change <> 0 OR amount_change <> 0
