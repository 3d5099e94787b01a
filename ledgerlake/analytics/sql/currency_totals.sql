SELECT
    year_month, currency, type,
    count(*) AS transactions,
    count(*) - count(amount_eur) AS unconverted,
    rate_to_eur,
    sum(amount)::DECIMAL(28, 2) AS total_amount,
    round(sum(amount_eur), 2)::DECIMAL(18, 2) AS total_eur
FROM {{ledger}}
LEFT JOIN fx_rates USING (currency)
GROUP BY ALL
