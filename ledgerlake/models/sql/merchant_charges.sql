-- Every priced expense with its merchant's median and whether it is within 2% of that.
SELECT
    *,
    amount_eur::DOUBLE BETWEEN median_eur * 0.98::DOUBLE AND median_eur * 1.02::DOUBLE AS in_band
FROM (
    SELECT *, quantile_cont(amount_eur::DOUBLE, 0.5) OVER (PARTITION BY merchant) AS median_eur
    FROM {{ledger}}
    WHERE type = 'expense' AND merchant IS NOT NULL AND amount_eur IS NOT NULL
)
