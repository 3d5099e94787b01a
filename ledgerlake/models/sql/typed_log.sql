-- Every log row trimmed, typed and converted on its own, with the id as it was sent.
WITH parsed AS (
    SELECT
        trim(transaction_id, ' ') AS transaction_id,
        CASE WHEN regexp_full_match(date, '[\s\v]*\d{4}-\d{1,2}-\d{1,2}[\s\v]*')
                AND NOT contains(date, '0000-')
            THEN try_cast(regexp_extract(date, '[\d-]+') AS DATE)
        END AS date,
        trim(merchant, ' ') AS merchant,
        CASE WHEN regexp_full_match(amount, '[\s\v]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\s\v]*')
            THEN try_cast(amount AS DECIMAL(18, 2))
        END AS amount,
        upper(trim(currency, ' ')) AS currency,
        lower(trim(type, ' ')) AS type,
        nullif(trim(category, ' '), '') AS category,
        nullif(trim(account, ' '), '') AS account,
        nullif(trim(notes, ' '), '') AS notes,
        _source,
        _ingested_at,
        transaction_id AS raw_id
    FROM bronze_transactions
)
SELECT
    transaction_id, date, merchant, amount, currency,
    try_cast(round(amount::DECIMAL(28, 2) * rate_to_eur, 4) AS DECIMAL(18, 4)) AS amount_eur,
    type, category, account, notes, _source, _ingested_at, raw_id
FROM parsed
LEFT JOIN fx_rates USING (currency)
