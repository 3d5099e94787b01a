SELECT
    fetched_at, sheet_row, if(reason IS NULL, 'bronze', 'quarantine') AS destination, reason,
    transaction_id, date, merchant, amount, currency, type, category, account, notes
FROM (
    SELECT * FROM {{valid_rows}}
    UNION ALL SELECT * FROM {{validated_rows}} WHERE reason IS NOT NULL
)
