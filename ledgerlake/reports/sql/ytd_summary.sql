WITH cashflow AS {{income_vs_expense}},
totals AS (
    SELECT
        coalesce(sum(total_income_eur) FILTER (year_month LIKE '2026-%'), 0)::DECIMAL(18, 2)
            AS ytd_income,
        coalesce(sum(total_expense_eur) FILTER (year_month LIKE '2026-%'), 0)::DECIMAL(18, 2)
            AS ytd_expense,
        (ytd_income - ytd_expense)::DECIMAL(18, 2) AS ytd_net,
        (
            SELECT sum(net_eur) FROM cashflow
            WHERE year_month LIKE '2025-%'
                AND '2026' || year_month[5:] IN (SELECT year_month FROM cashflow)
        )::DECIMAL(18, 2) AS prev_net
    FROM cashflow
    HAVING count(*) > 0
),
shown AS (
    SELECT
        *,
        (ytd_net - prev_net)::DECIMAL(18, 2) AS net_delta,
        [
            if(eur < 0, '-', '') || format('{:,}', trunc(abs(eur))::BIGINT)
                || right(eur::VARCHAR, 3)
            FOR eur IN [ytd_income, ytd_expense, ytd_net, ytd_net - prev_net]
        ] AS labels
    FROM totals
)
SELECT
    * EXCLUDE (labels),
    '€' || labels[1] AS income_label,
    '€' || labels[2] AS expense_label,
    '€' || labels[3] AS net_label,
    if(net_delta >= 0, '+', '') || labels[4] || ' EUR vs same period last year' AS delta_label
FROM shown
