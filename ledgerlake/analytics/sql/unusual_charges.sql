WITH centred AS (
    SELECT
        transaction_id, merchant, date, amount_eur,
        median(amount_eur::DECIMAL(20, 6)) OVER (PARTITION BY merchant) AS median_eur
    FROM {{ledger}}
    WHERE type = 'expense' AND merchant IS NOT NULL AND amount_eur > 0
    QUALIFY count(*) OVER (PARTITION BY merchant) >= 10
)
SELECT
    *,
    median(abs(amount_eur - median_eur)::DECIMAL(20, 6)) OVER (PARTITION BY merchant) AS spread_eur
FROM centred
QUALIFY amount_eur > median_eur + 10 * spread_eur AND amount_eur > 1.5 * median_eur
