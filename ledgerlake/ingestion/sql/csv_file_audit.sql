WITH sheet_transactions AS {{csv_read_records}},
counts AS (
    SELECT file_id, count(*) AS total, count(reason) AS skipped
    FROM {{validated_rows}}
    GROUP BY file_id
)
SELECT
    file_id, file_path, size_bytes, status,
    CASE WHEN status IN ('accepted', 'missing_columns') THEN coalesce(array_to_string(
        list_sort([name FOR name IN required IF NOT list_contains(header, name)]), ', '
    ), '') END AS missing_columns,
    CASE WHEN status IN ('accepted', 'missing_columns') THEN coalesce(array_to_string(
        list_sort([name FOR name IN list_distinct(header) IF NOT list_contains(required, name)]),
        ', '
    ), '') END AS extra_columns,
    CASE WHEN status = 'accepted' THEN coalesce(total, 0) END AS total_rows,
    CASE WHEN status = 'accepted' THEN coalesce(total - skipped, 0) END AS valid_rows,
    CASE WHEN status = 'accepted' THEN coalesce(skipped, 0) END AS skipped_rows
FROM {{parsed_files}}
LEFT JOIN counts USING (file_id)
