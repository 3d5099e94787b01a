WITH moves AS (
    SELECT
        account, date,
        if(type = 'income', amount_eur, -amount_eur) AS signed,
        if(type = 'expense', amount_eur, 0) AS spent
    FROM {{ledger}}
    WHERE type IN ('income', 'expense') AND COLUMNS('^(account|date|amount_eur)$') IS NOT NULL
)
SELECT DISTINCT
    account,
    date,
    (sum(signed) OVER (PARTITION BY account, date))::DECIMAL(28, 4) AS net_eur,
    (sum(signed) OVER (PARTITION BY account ORDER BY date))::DECIMAL(28, 4) AS balance_eur,
    (sum(spent) OVER (PARTITION BY account ORDER BY date RANGE INTERVAL 29 DAYS PRECEDING))
        ::DECIMAL(28, 4) AS spend_30d_eur
FROM moves
