-- Every column but the segment.
SELECT user_id, days_since_last, order_count, order_total_amount FROM ({{user_lifetime_totals}})
