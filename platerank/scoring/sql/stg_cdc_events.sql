SELECT * EXCLUDE (old_value, new_value, old, new)
FROM {{parsed_events}} WHERE change_type IN ('INSERT', 'UPDATE')
