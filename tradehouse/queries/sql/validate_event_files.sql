WITH counted AS (
    SELECT file_id, any_value(expected_lines) AS expected_lines, count(status) AS line_count,
        count(*) FILTER (status = 'blank') AS blank_lines,
        count(*) FILTER (status = 'malformed') AS malformed_lines,
        count(*) FILTER (status = 'bad_value') AS bad_value_lines,
        count(*) FILTER (len(missing_keys) > 0) AS missing_field_lines,
        count(*) FILTER (
            coalesce(split_original_amount, 0) <> coalesce(split_total_amount, 0)
                + coalesce(split_activity_amount, 0) + coalesce(split_coupon_amount, 0)
        ) AS bad_amount_lines,
        count(*) FILTER (status = 'ok' AND coalesce(is_refund, -1) NOT IN (0, 1)) AS bad_flag_lines,
        count(*) FILTER (status = 'ok') - count(DISTINCT event_id) AS bad_id_lines
    FROM event_files FULL JOIN {{decoded_lines}} USING (file_id)
    GROUP BY file_id
)
SELECT *,
    (expected_lines IS NULL OR expected_lines = line_count)
    AND blank_lines + malformed_lines + bad_value_lines + missing_field_lines
        + bad_amount_lines + bad_flag_lines + bad_id_lines = 0 AS passed
FROM counted
