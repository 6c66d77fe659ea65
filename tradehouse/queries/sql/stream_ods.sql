SELECT {{event_columns}} FROM {{latest_records}}
