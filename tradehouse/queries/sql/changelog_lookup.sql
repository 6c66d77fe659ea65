WITH versions AS (
    SELECT *, row_number() OVER in_order AS version_no, lead(load_date) OVER in_order AS replaced_on
    FROM {{event_versions}}
    WINDOW in_order AS (PARTITION BY event_id ORDER BY load_date NULLS FIRST)
)
SELECT load_date, if(version_no = 1, '+I', '+U') AS row_kind, {{event_columns}}
FROM versions
WHERE load_date IS NOT NULL
UNION ALL
SELECT replaced_on, '-U', {{event_columns}} FROM versions WHERE replaced_on IS NOT NULL
