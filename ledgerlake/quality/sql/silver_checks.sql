SELECT
    table_name, column_name, check_name,
    CASE check_name
        WHEN 'unique' THEN count(DISTINCT row_key) FILTER (fails)
        ELSE count(row_key) FILTER (fails)
    END AS failures,
    failures = 0 AS passed
FROM {{silver_outcomes}}
GROUP BY table_name, column_name, check_name
