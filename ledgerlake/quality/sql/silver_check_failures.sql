SELECT table_name, column_name, check_name, row_key
FROM {{silver_outcomes}}
WHERE fails AND row_key IS NOT NULL
