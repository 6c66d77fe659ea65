-- Every column but the two that describe files.
SELECT run_no, sink_name, run_no = 1 AND row_count > 0 AS is_fresh, row_count
FROM (SELECT *, unnest([1, 2]) AS run_no FROM ({{stream_resume}}))
WHERE sink_name <> 'serving_report'
