SELECT {{event_columns}}, file_id, line_no
FROM {{decoded_lines}}
WHERE event_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY file_id DESC, line_no DESC) = 1
