SELECT * EXCLUDE (load_date)
FROM {{sku_versions}}
QUALIFY updated_at = max(updated_at) OVER (PARTITION BY sku_id)
