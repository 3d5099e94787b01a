WITH quotes AS (
    SELECT DISTINCT ON (currency, rate_date) currency AS quoted, rate_date, rate_to_eur
    FROM fx_quotes
    WHERE rate_to_eur > 0
    ORDER BY _ingested_at DESC, rate_to_eur DESC
),
rated AS (
    SELECT
        transaction_id, date, currency, amount, amount_eur,
        if(currency = 'EUR', date, rate_date) AS rate_date,
        if(currency = 'EUR' AND date IS NOT NULL, 1, rate_to_eur)::DECIMAL(10, 6) AS rate_to_eur
    FROM {{ledger}}
    ASOF LEFT JOIN quotes ON currency = quoted AND date >= rate_date
)
SELECT *, try_cast(round(amount::DECIMAL(28, 2) * rate_to_eur, 4) AS DECIMAL(18, 4)) AS dated_eur
FROM rated
