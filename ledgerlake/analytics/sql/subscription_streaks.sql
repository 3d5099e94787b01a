WITH subscriptions AS {{account_subscriptions}},
paid AS (
    SELECT account, merchant, year_month, min(date) AS day, sum(amount_eur) AS eur
    FROM {{steady_payer_charges}}
    SEMI JOIN subscriptions USING (account, merchant)
    WHERE date IS NOT NULL
    GROUP BY ALL
),
stepped AS (
    SELECT
        *,
        date_diff('month', lag(day) OVER (PARTITION BY account, merchant ORDER BY day), day) AS step
    FROM paid
),
runs AS (
    SELECT *, count(*) FILTER (step > 1) OVER (PARTITION BY account, merchant ORDER BY day) AS run
    FROM stepped
)
SELECT
    account,
    merchant,
    min(year_month) AS first_month,
    max(year_month) AS last_month,
    count(*)::INTEGER AS months,
    round(sum(eur), 2)::DECIMAL(18, 2) AS paid_eur,
    CASE
        WHEN run < max(run) OVER (PARTITION BY account, merchant) THEN 'resumed'
        WHEN last_month >= '2026-05' THEN 'active'
        ELSE 'lapsed'
    END AS status
FROM runs
GROUP BY account, merchant, run
