SELECT
    transaction_id, account, merchant, currency, amount, date,
    lag(transaction_id) OVER alike AS previous_id,
    (date - lag(date) OVER alike)::INTEGER AS days_apart
FROM {{ledger}}
WHERE type = 'expense' AND COLUMNS('^(account|merchant|currency|amount|date)$') IS NOT NULL
WINDOW alike AS (PARTITION BY account, merchant, currency, amount ORDER BY date, transaction_id)
QUALIFY days_apart <= 3
