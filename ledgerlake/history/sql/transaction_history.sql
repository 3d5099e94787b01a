SELECT
    transaction_id, date, merchant, amount, currency, type, category, account, notes,
    version::INTEGER AS version,
    min(_ingested_at) AS valid_from,
    lead(min(_ingested_at)) OVER (PARTITION BY transaction_id ORDER BY version) AS valid_to,
    count(*) AS loads
FROM (
    SELECT
        *,
        count(*) FILTER (outcome <> 'unchanged')
            OVER (PARTITION BY transaction_id ORDER BY _ingested_at) AS version
    FROM {{sendings}}
)
GROUP BY transaction_id, date, merchant, amount, currency, type, category, account, notes, version
