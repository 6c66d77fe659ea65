(
    WITH objects AS (
        SELECT *,
            CASE WHEN json_valid(line_text)
                AND regexp_full_match(line_text, '(?s)[ \t]*\{.*\}[ \t]*')
                THEN line_text END::JSON AS record
        FROM event_file_lines
    ),
    fields AS (
        SELECT file_id, line_no, field,
            json_type(record, '$.' || field) AS kind, record ->> ('$.' || field) AS spelled
        FROM (SELECT *, unnest({{event_keys}}) AS field FROM objects WHERE record IS NOT NULL)
    ),
    faults AS (
        SELECT file_id, line_no,
            bool_or(kind <> 'NULL' AND NOT CASE
                WHEN field = 'dt' THEN
                    spelled SIMILAR TO '\d{4}-\d\d-\d\d'
                    AND TRY_CAST(spelled AS DATE) IS NOT NULL
                WHEN field = 'event_time' THEN
                    spelled SIMILAR TO '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d{3})?'
                    AND TRY_CAST(spelled AS TIMESTAMP) IS NOT NULL
                WHEN field LIKE 'split%' THEN
                    kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                    AND TRY_CAST(spelled AS DECIMAL(16, 2)) IS NOT NULL
                WHEN field LIKE '%id' THEN
                    kind IN ('BIGINT', 'UBIGINT') AND TRY_CAST(spelled AS BIGINT) IS NOT NULL
                ELSE kind IN ('BIGINT', 'UBIGINT') AND TRY_CAST(spelled AS INTEGER) IS NOT NULL
            END) AS has_bad_value
        FROM fields
        GROUP BY ALL
    ),
    classified AS (
        SELECT file_id, line_no, line_text, json_keys(record) AS present_keys,
            CASE
                WHEN regexp_full_match(line_text, '[\t-\r\x{85}\p{Z}]*') THEN 'blank'
                WHEN record IS NULL THEN 'malformed'
                WHEN has_bad_value THEN 'bad_value'
                ELSE 'ok'
            END AS status
        FROM objects LEFT JOIN faults USING (file_id, line_no)
    )
    SELECT file_id, line_no, status,
        list_filter({{event_keys}}, lambda k: NOT list_contains(present_keys, k)) AS missing_keys,
        {{json_values}}
    FROM (SELECT *, CASE WHEN status = 'ok' THEN line_text END::JSON AS record FROM classified)
)
