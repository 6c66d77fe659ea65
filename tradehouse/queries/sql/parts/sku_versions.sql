(
    SELECT *
    FROM (SELECT *, NULL::DATE AS load_date FROM sku_info UNION SELECT * FROM sku_info_loads)
    QUALIFY row_number() OVER (
        PARTITION BY sku_id, updated_at ORDER BY load_date DESC NULLS LAST
    ) = 1
)
