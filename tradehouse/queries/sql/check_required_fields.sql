SELECT file_id, line_no, array_to_string(missing_keys, ', ') AS missing_fields,
    len(missing_keys)::INTEGER AS missing_count
FROM {{decoded_lines}}
WHERE len(missing_keys) > 0
