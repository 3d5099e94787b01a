-- The valid rows of sheet_transactions with their ledger fields as Bronze stores them.
SELECT * REPLACE (
    clean_transaction_id AS transaction_id,
    clean_date AS date,
    clean_merchant AS merchant,
    upper(clean_currency) AS currency,
    lower(clean_type) AS type,
    clean_category AS category,
    clean_account AS account,
    clean_notes AS notes
)
FROM {{validated_rows}}
WHERE reason IS NULL
