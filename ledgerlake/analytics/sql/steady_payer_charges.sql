-- The charges within 2% of the median of their account and merchant.
SELECT
    *, quantile_cont(amount_eur::DOUBLE, 0.5) OVER (PARTITION BY account, merchant) AS median_eur
FROM {{ledger}}
WHERE type = 'expense' AND COLUMNS('^(account|merchant|amount_eur)$') IS NOT NULL
QUALIFY amount_eur::DOUBLE BETWEEN median_eur * 0.98::DOUBLE AND median_eur * 1.02::DOUBLE
