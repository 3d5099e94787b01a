WITH newest AS (
    SELECT
        transaction_id, _ingested_at,
        [date, merchant, amount, currency, type, category, account, notes, _source] AS cells
    FROM bronze_transactions
    WHERE trim(transaction_id, ' ') <> ''
    QUALIFY _ingested_at = max(_ingested_at) OVER (PARTITION BY transaction_id)
),
tied AS (
    SELECT transaction_id, _ingested_at, count(*) AS tied_rows, list(DISTINCT cells) AS variants
    FROM newest
    GROUP BY ALL
)
SELECT
    transaction_id, _ingested_at, tied_rows,
    len(variants) AS versions,
    array_to_string(
        list_filter(
            ['date', 'merchant', 'amount', 'currency', 'type', 'category', 'account', 'notes',
                '_source'],
            lambda name, i: list_unique([[cells[i]] FOR cells IN variants]) > 1
        ),
        ', '
    ) AS differing_columns
FROM tied
WHERE len(variants) > 1
