WITH counted AS (
    SELECT
        *,
        row_number() OVER in_turn AS turn,
        sum(if(type = 'expense', 1, -1)) OVER in_turn + (type = 'income')::INTEGER AS level
    FROM {{ledger}}
    WHERE (type = 'expense' OR (type = 'income' AND category = 'Money Back'))
        AND amount > 0
        AND COLUMNS(['account', 'merchant', 'currency', 'date']) IS NOT NULL
    WINDOW in_turn AS (
        PARTITION BY account, merchant, currency, amount
        ORDER BY date, type, transaction_id, category NULLS FIRST
        ROWS UNBOUNDED PRECEDING
    )
)
SELECT
    transaction_id AS refund_id,
    date AS refunded_on,
    account,
    merchant,
    currency,
    amount,
    amount_eur,
    lag(transaction_id) OVER on_level AS purchase_id,
    lag(date) OVER on_level AS purchased_on,
    lag(category) OVER on_level AS purchase_category
FROM counted
WINDOW on_level AS (PARTITION BY account, merchant, currency, amount, level ORDER BY turn)
QUALIFY type = 'income'
