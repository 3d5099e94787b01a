WITH standing AS (
    SELECT
        fetched_at,
        clean_transaction_id AS transaction_id,
        [coalesce(cell, '') FOR cell IN
            [date, merchant, amount, currency, type, category, account, notes]] AS cells
    FROM {{validated_rows}}
    WHERE clean_transaction_id <> ''
    QUALIFY sheet_row = max(sheet_row) OVER (PARTITION BY fetched_at, clean_transaction_id)
),
steps AS (
    SELECT lag(fetched_at) OVER (ORDER BY fetched_at) AS earlier, fetched_at AS later
    FROM (SELECT DISTINCT fetched_at FROM sheet_transactions)
    QUALIFY earlier IS NOT NULL
),
was AS (SELECT later, transaction_id, cells FROM standing JOIN steps ON fetched_at = earlier),
now AS (SELECT later, transaction_id, cells FROM standing JOIN steps ON fetched_at = later)
SELECT
    later AS fetched_at,
    transaction_id,
    CASE WHEN was.cells IS NULL THEN 'added' WHEN now.cells IS NULL THEN 'removed' ELSE 'edited'
    END AS change,
    CASE WHEN change = 'edited' THEN array_to_string(
        list_filter(
            ['date', 'merchant', 'amount', 'currency', 'type', 'category', 'account', 'notes'],
            lambda name, i: was.cells[i] <> now.cells[i]
        ),
        ', '
    ) END AS changed_columns
FROM was
FULL JOIN now USING (later, transaction_id)
WHERE was.cells IS DISTINCT FROM now.cells
