SELECT fetched_at, sheet_row, transaction_id, reason, bad_value
FROM {{validated_rows}}
WHERE reason IS NOT NULL
