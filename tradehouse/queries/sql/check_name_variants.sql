WITH spellings (name_column, spelling, sku_count) AS (
    SELECT 'category_name', category_name, count(*) FROM sku_info GROUP BY category_name
    UNION ALL
    SELECT 'brand_name', brand_name, count(*) FROM sku_info GROUP BY brand_name
)
SELECT *, first_value(spelling) OVER (
    PARTITION BY name_column, lower(trim(spelling, ' ')) ORDER BY sku_count DESC, spelling
) AS usual_spelling
FROM spellings
QUALIFY spelling <> usual_spelling
