WITH sheet_transactions AS {{csv_read_records}}
SELECT
    file_id,
    record_number,
    CASE WHEN reason IS NULL THEN 'preview' ELSE 'issue' END AS kind,
    'Row ' || record_number || ': ' || CASE reason
        WHEN 'empty_id' THEN 'empty transaction_id'
        ELSE replace(reason, '_', ' ') || ' ''' || bad_value || ''''
    END AS message,
    count(*) FILTER (reason IS NULL) OVER (PARTITION BY file_id) AS valid_rows,
    count(reason) OVER (PARTITION BY file_id) AS skipped_rows,
    transaction_id, date, merchant, amount, currency, type, category, account, notes
FROM {{validated_rows}}
QUALIFY reason IS NOT NULL
    OR row_number() OVER (PARTITION BY file_id, reason ORDER BY record_number) <= 10
