WITH actions AS (
    SELECT
        transaction_id AS raw_id,
        CASE
            WHEN min(_ingested_at) >= TIMESTAMPTZ '2026-06-01 00:00:00+00' THEN 'inserted'
            WHEN max(_ingested_at) >= TIMESTAMPTZ '2026-06-01 00:00:00+00' THEN 'updated'
            ELSE 'untouched'
        END AS action
    FROM bronze_transactions
    GROUP BY transaction_id
)
SELECT * EXCLUDE (raw_id, year_month)
FROM {{ledger}}
JOIN actions USING (raw_id)
