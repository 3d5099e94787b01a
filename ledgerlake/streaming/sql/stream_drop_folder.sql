WITH sheet_transactions AS {{csv_read_records}}
SELECT
    file_id, record_number,
    transaction_id, date, merchant, amount, currency, type, category, account, notes,
    'csv_upload' AS _source, arrived_at AS _ingested_at
FROM {{valid_rows}}
JOIN upload_files USING (file_id)
