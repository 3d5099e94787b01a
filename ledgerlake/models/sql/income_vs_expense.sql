WITH totals AS (
    SELECT
        year_month,
        coalesce(round(sum(amount_eur) FILTER (type = 'income'), 2), 0) AS income,
        coalesce(round(sum(amount_eur) FILTER (type = 'expense'), 2), 0) AS expense
    FROM {{ledger}}
    GROUP BY year_month
),
recent AS (
    SELECT *, sum(((income - expense) * 100)::HUGEINT) OVER w AS cents, count(*) OVER w AS months
    FROM totals
    WINDOW w AS (ORDER BY year_month NULLS FIRST ROWS 2 PRECEDING)
)
SELECT
    year_month,
    income::DECIMAL(18, 2) AS total_income_eur,
    expense::DECIMAL(18, 2) AS total_expense_eur,
    (income - expense)::DECIMAL(18, 2) AS net_eur,
    -- Division is done in whole cents, because DuckDB divides decimals as doubles.
    (sign(cents) * ((2 * abs(cents) + months) // (2 * months)) * 0.01)::DECIMAL(18, 2)
        AS rolling_3m_avg_net_eur
FROM recent
