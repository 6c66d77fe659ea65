-- Every column but the offset.
SELECT file_id, line_no, line_text AS payload
FROM event_file_lines
WHERE file_id IN (SELECT file_id FROM ({{validate_event_files}}) WHERE passed)
