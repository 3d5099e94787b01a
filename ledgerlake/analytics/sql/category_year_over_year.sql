WITH burn AS (
    SELECT year_month, category, type, total_eur FROM {{monthly_burn}}
    WHERE year_month IS NOT NULL AND type IN ('income', 'expense')
),
earlier AS (
    SELECT
        printf('%04d%s', year_month[:4]::INTEGER + 1, year_month[5:]) AS year_month,
        category, type, total_eur AS prior_eur
    FROM burn
),
compared AS (
    SELECT
        *,
        ((total_eur::DECIMAL(28, 2) - prior_eur) * 1000000)::HUGEINT AS part,
        nullif((prior_eur::DECIMAL(28, 2) * 100)::HUGEINT, 0) AS whole
    FROM burn
    LEFT JOIN earlier USING (year_month, category, type)
)
SELECT
    year_month, category, type, total_eur, prior_eur,
    (total_eur - prior_eur)::DECIMAL(18, 2) AS change_eur,
    (sign(part) * sign(whole) * ((2 * abs(part) + abs(whole)) // (2 * abs(whole))) * 0.01)
        ::DECIMAL(24, 2) AS change_pct
FROM compared
