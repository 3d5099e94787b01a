WITH bronze_transactions AS (
    SELECT * FROM bronze_transactions
    UNION ALL SELECT * FROM {{sheet_snapshot_ingest}}
    UNION ALL SELECT * FROM {{loaded_uploads}}
),
counts AS (
    SELECT transaction_id AS raw_id, count(*) AS sendings, count(DISTINCT _source) AS sources
    FROM bronze_transactions
    GROUP BY transaction_id
)
SELECT * EXCLUDE (raw_id, year_month)
FROM {{ledger}}
JOIN counts USING (raw_id)
