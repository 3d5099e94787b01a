SELECT DISTINCT * EXCLUDE (_source, _ingested_at)
FROM bronze_transactions
WHERE trim(transaction_id, ' ') <> ''
