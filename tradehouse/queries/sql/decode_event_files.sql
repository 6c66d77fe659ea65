SELECT * EXCLUDE (missing_keys) FROM {{decoded_lines}}
