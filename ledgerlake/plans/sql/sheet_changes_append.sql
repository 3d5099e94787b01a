WITH offered AS (
    WITH bronze_transactions AS (
        SELECT * FROM {{sheet_snapshot_ingest}}
        WHERE _ingested_at = (SELECT max(fetched_at) FROM sheet_transactions)
    )
    SELECT * FROM {{winning_versions}}
),
known AS (
    SELECT
        transaction_id,
        [coalesce(cell, '') FOR cell IN
            [date, merchant, amount, currency, type, category, account, notes]] AS cells
    FROM {{winning_versions}}
)
SELECT offered.*, CASE WHEN cells IS NULL THEN 'new' ELSE 'changed' END AS action
FROM offered
LEFT JOIN known USING (transaction_id)
WHERE cells IS DISTINCT FROM [date, merchant, amount, currency, type, category, account, notes]
