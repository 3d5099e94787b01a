-- Each id's winning row in each load, and whether it is new, changed or unchanged.
WITH picked AS (
    SELECT *, [date, merchant, amount, currency, type, category, account, notes] AS cells
    FROM bronze_transactions
    WHERE trim(transaction_id, ' ') <> ''
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id, _ingested_at
        ORDER BY date DESC, merchant DESC, amount DESC, currency DESC, type DESC,
            category DESC, account DESC, notes DESC, _source DESC
    ) = 1
)
SELECT
    * EXCLUDE (cells),
    CASE
        WHEN row_number() OVER w = 1 THEN 'new'
        WHEN cells IS DISTINCT FROM lag(cells) OVER w THEN 'changed'
        ELSE 'unchanged'
    END AS outcome
FROM picked
WINDOW w AS (PARTITION BY transaction_id ORDER BY _ingested_at)
