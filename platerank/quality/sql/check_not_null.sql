SELECT model, column_name, row_key, count(*) AS failing_rows
FROM {{checked_cells}} WHERE cell IS NULL GROUP BY ALL
