WITH cashflow AS (
    SELECT
        *,
        year_month LIKE '2026-%' AS this_year,
        year_month LIKE '2025-%' AND bool_or(this_year) OVER (PARTITION BY account, year_month[6:])
            AS comparable
    FROM {{account_cashflow}}
)
SELECT
    account,
    coalesce(sum(total_income_eur) FILTER (this_year), 0)::DECIMAL(18, 2) AS ytd_income,
    coalesce(sum(total_expense_eur) FILTER (this_year), 0)::DECIMAL(18, 2) AS ytd_expense,
    (ytd_income - ytd_expense)::DECIMAL(18, 2) AS ytd_net,
    (sum(net_eur) FILTER (comparable))::DECIMAL(18, 2) AS prev_net,
    (ytd_net - prev_net)::DECIMAL(18, 2) AS net_delta
FROM cashflow
GROUP BY account
