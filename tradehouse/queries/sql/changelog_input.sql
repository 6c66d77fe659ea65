-- Every column but the commit number.
SELECT record_offset, '+I' AS row_kind, {{event_columns}} FROM {{topic_events}}
