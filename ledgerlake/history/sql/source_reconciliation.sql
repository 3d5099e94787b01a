WITH sheet AS (
    WITH bronze_transactions AS (SELECT * FROM bronze_transactions WHERE _source = 'google_sheets')
    SELECT *, (date, merchant, amount, currency, type, category, account) AS said FROM {{ledger}}
),
upload AS (
    WITH bronze_transactions AS (SELECT * FROM bronze_transactions WHERE _source = 'csv_upload')
    SELECT *, (date, merchant, amount, currency, type, category, account) AS said FROM {{ledger}}
)
SELECT
    raw_id AS transaction_id,
    CASE
        WHEN upload.raw_id IS NULL THEN 'sheet_only'
        WHEN sheet.raw_id IS NULL THEN 'upload_only'
        WHEN sheet.said IS DISTINCT FROM upload.said THEN 'different'
        ELSE 'same'
    END AS status,
    sheet.amount_eur AS sheet_eur,
    upload.amount_eur AS upload_eur,
    sheet._ingested_at AS sheet_loaded_at,
    upload._ingested_at AS upload_loaded_at
FROM sheet
FULL JOIN upload USING (raw_id)
