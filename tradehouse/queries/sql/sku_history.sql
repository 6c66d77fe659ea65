WITH changes AS (
    SELECT *
    FROM {{sku_versions}}
    QUALIFY [sku_name, category_name, brand_name] IS DISTINCT FROM
        lag([sku_name, category_name, brand_name]) OVER (PARTITION BY sku_id ORDER BY updated_at)
)
SELECT sku_id, updated_at AS valid_from, lead(updated_at) OVER in_time AS valid_to,
    sku_name, category_name, brand_name, lead(updated_at) OVER in_time IS NULL AS is_current
FROM changes
WINDOW in_time AS (PARTITION BY sku_id ORDER BY updated_at)
