SELECT *, 21 AS key_count FROM {{project_recommendation}}
