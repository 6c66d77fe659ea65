(SELECT unnest([1, 7, 30])::BIGINT AS recent_days)
