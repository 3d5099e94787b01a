WITH checked AS {{checked_ledger}},
cashflow AS (
    WITH bronze_transactions AS (
        SELECT * FROM bronze_transactions
        WHERE transaction_id IN (SELECT raw_id FROM checked WHERE NOT faulty AND NOT repeated)
    )
    SELECT * FROM {{income_vs_expense}}
)
SELECT
    *,
    (
        SELECT count(*) FROM checked
        WHERE checked.year_month = cashflow.year_month AND (faulty OR repeated)
    ) AS quarantined_rows
FROM cashflow
