-- The batch report of each of `anchors`, from the `lines` that carry that anchor.
(
    WITH filled AS (
        SELECT anchor, recent_days, {{layered_metrics}}
        FROM lines JOIN {{ranges}} ON anchor - dt BETWEEN 0 AND recent_days - 1
        GROUP BY anchor, recent_days
    )
    SELECT anchor AS dt, recent_days,
        coalesce(order_total_amount, if(recent_days > 1, 0, NULL))::DECIMAL(16, 2)
            AS order_total_amount,
        coalesce(order_count, if(recent_days > 1, 0, NULL)) AS order_count,
        coalesce(order_user_count, if(recent_days > 1, 0, NULL)) AS order_user_count,
        coalesce(order_refund_count, 0) AS order_refund_count,
        coalesce(order_refund_user_count, 0) AS order_refund_user_count,
        avg_order_amount
    FROM (SELECT anchor, unnest([1, 7, 30])::BIGINT AS recent_days FROM anchors)
    LEFT JOIN filled USING (anchor, recent_days)
    WHERE recent_days = 1 OR anchor IN (SELECT anchor FROM filled)
)
