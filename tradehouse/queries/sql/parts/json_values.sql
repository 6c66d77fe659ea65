-- The event columns of the JSON value `record`; null where a value does not fit.
TRY_CAST(record ->> '$.event_id' AS BIGINT) AS event_id,
TRY_CAST(record ->> '$.order_id' AS BIGINT) AS order_id,
TRY_CAST(record ->> '$.user_id' AS BIGINT) AS user_id,
TRY_CAST(record ->> '$.sku_id' AS BIGINT) AS sku_id,
TRY_CAST(record ->> '$.event_time' AS TIMESTAMP) AS event_time,
TRY_CAST(record ->> '$.dt' AS DATE) AS dt,
TRY_CAST(record ->> '$.sku_num' AS INTEGER) AS sku_num,
TRY_CAST(record ->> '$.split_original_amount' AS DECIMAL(16, 2)) AS split_original_amount,
TRY_CAST(record ->> '$.split_activity_amount' AS DECIMAL(16, 2)) AS split_activity_amount,
TRY_CAST(record ->> '$.split_coupon_amount' AS DECIMAL(16, 2)) AS split_coupon_amount,
TRY_CAST(record ->> '$.split_total_amount' AS DECIMAL(16, 2)) AS split_total_amount,
TRY_CAST(record ->> '$.is_refund' AS INTEGER) AS is_refund
