WITH loads AS (
    SELECT
        _ingested_at,
        count(*) AS total_rows,
        count(*) FILTER (coalesce(trim(transaction_id, ' '), '') = '') AS blank_id_rows
    FROM bronze_transactions
    GROUP BY _ingested_at
)
SELECT
    _ingested_at, total_rows, blank_id_rows,
    total_rows - blank_id_rows - count(outcome) AS surplus_rows,
    count(*) FILTER (outcome = 'new') AS new_ids,
    count(*) FILTER (outcome = 'changed') AS changed_ids,
    count(*) FILTER (outcome = 'unchanged') AS unchanged_ids
FROM loads
LEFT JOIN {{sendings}} USING (_ingested_at)
GROUP BY _ingested_at, total_rows, blank_id_rows
