SELECT file_id, line_no, line_text, if(status = 'ok', 'null_key', status) AS reason
FROM event_file_lines JOIN {{decoded_lines}} USING (file_id, line_no)
WHERE event_id IS NULL
