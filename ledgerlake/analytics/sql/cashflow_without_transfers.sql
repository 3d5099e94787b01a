WITH bronze_transactions AS (
    SELECT * FROM bronze_transactions
    WHERE transaction_id NOT IN (SELECT unnest(raw_ids) FROM {{matched_legs}})
)
SELECT * FROM {{income_vs_expense}}
