SELECT
    year_month, currency, type,
    count(*) AS transactions,
    coalesce(round(sum(amount_eur), 2), 0)::DECIMAL(18, 2) AS old_eur,
    coalesce(
        round(sum(try_cast(round(amount::DECIMAL(28, 2) * rate, 4) AS DECIMAL(18, 4))), 2), 0
    )::DECIMAL(18, 2) AS new_eur,
    (new_eur - old_eur)::DECIMAL(18, 2) AS difference_eur
FROM {{ledger}}
JOIN (VALUES ('EUR', 1.000000), ('USD', 0.926000), ('INR', 0.011000)) AS edited (currency, rate)
    USING (currency)
WHERE date IS NOT NULL AND amount IS NOT NULL AND type IN ('income', 'expense')
GROUP BY year_month, currency, type
