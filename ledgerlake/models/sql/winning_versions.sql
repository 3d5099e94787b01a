-- The raw row that stands for each id: the latest load, then the greatest raw fields.
SELECT *
FROM bronze_transactions
WHERE trim(transaction_id, ' ') <> ''
QUALIFY row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY _ingested_at DESC, date DESC, merchant DESC, amount DESC, currency DESC, type DESC,
        category DESC, account DESC, notes DESC, _source DESC
) = 1
