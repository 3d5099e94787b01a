WITH marked AS (
    SELECT
        *,
        _source = 'csv_upload'
            AND _ingested_at >= TIMESTAMPTZ '2026-06-10 00:00:00+00'
            AND _ingested_at < TIMESTAMPTZ '2026-06-20 00:00:00+00' AS is_withdrawn
    FROM bronze_transactions
),
touched AS (
    SELECT transaction_id AS raw_id, count(*) AS withdrawn_rows, list(_ingested_at) AS times
    FROM marked
    WHERE is_withdrawn AND trim(transaction_id, ' ') <> ''
    GROUP BY ALL
),
remaining AS (
    WITH bronze_transactions AS (SELECT * EXCLUDE (is_withdrawn) FROM marked WHERE NOT is_withdrawn)
    SELECT * FROM {{ledger}}
)
SELECT
    raw_id AS transaction_id,
    CASE
        WHEN remaining._source IS NULL THEN 'removed'
        WHEN earlier._source = 'csv_upload' AND earlier._ingested_at IN times THEN 'reverted'
        ELSE 'kept'
    END AS action,
    withdrawn_rows,
    earlier.date AS old_date,
    earlier.category AS old_category,
    earlier.amount_eur AS old_amount_eur,
    remaining.date,
    remaining.category,
    remaining.amount_eur,
    remaining._source,
    remaining._ingested_at
FROM touched
JOIN {{ledger}} AS earlier USING (raw_id)
LEFT JOIN remaining USING (raw_id)
