SELECT *
FROM (
    SELECT
        fetched_at,
        sheet_row,
        unnest([
            'transaction_id', 'date', 'merchant', 'currency', 'type', 'category', 'account', 'notes'
        ]) AS column_name,
        unnest([
            transaction_id, date, merchant, currency, type, category, account, notes
        ]) AS raw_value,
        unnest([
            clean_transaction_id, clean_date, clean_merchant, clean_currency, clean_type,
            clean_category, clean_account, clean_notes
        ]) AS clean_value
    FROM {{validated_rows}}
)
WHERE raw_value <> clean_value
