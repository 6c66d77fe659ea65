SELECT {{event_columns}}, updated_at, load_date
FROM {{event_versions}}
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY load_date DESC NULLS LAST) = 1
