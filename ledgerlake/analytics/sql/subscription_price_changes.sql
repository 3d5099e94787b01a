WITH changes AS (
    SELECT
        account, merchant, currency, date AS changed_on,
        lag(amount) OVER w AS old_amount, amount AS new_amount
    FROM {{ledger}}
    SEMI JOIN {{account_subscriptions}} USING (account, merchant)
    WHERE type = 'expense' AND date IS NOT NULL AND currency IS NOT NULL AND amount > 0
    WINDOW w AS (PARTITION BY account, merchant, currency ORDER BY date, amount)
    QUALIFY lag(amount, 2) OVER w = old_amount AND old_amount <> amount
        AND lead(amount) OVER w = amount
)
SELECT
    * EXCLUDE (part, whole),
    (sign(part) * ((2 * abs(part) + whole) // (2 * whole)) * 0.01)::DECIMAL(24, 2) AS change_pct
FROM (
    SELECT
        *,
        ((new_amount::DECIMAL(28, 2) - old_amount) * 1000000)::HUGEINT AS part,
        (old_amount::DECIMAL(28, 2) * 100)::HUGEINT AS whole
    FROM changes
)
