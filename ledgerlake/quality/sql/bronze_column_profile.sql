SELECT
    _source,
    column_name,
    count(*) AS total_rows,
    count(*) - count(cell) AS null_rows,
    count(*) FILTER (trim(cell, ' ') = '') AS blank_rows,
    count(*) FILTER (trim(cell, ' ') <> '' AND (cell LIKE ' %' OR cell LIKE '% ')) AS padded_rows,
    count(DISTINCT cell) AS distinct_values,
    max(length(cell))::INTEGER AS max_length
FROM bronze_transactions
UNPIVOT INCLUDE NULLS (
    cell FOR column_name IN (
        transaction_id, date, merchant, amount, currency, type, category, account, notes
    )
)
GROUP BY _source, column_name
