SELECT
    transaction_id, date, merchant, amount, currency, type, category, account, notes,
    'google_sheets' AS _source, fetched_at AS _ingested_at
FROM {{valid_rows}}
