WITH rates AS (SELECT *, count(*) OVER (PARTITION BY currency) AS copies FROM fx_rates)
SELECT *, failures = 0 AS passed
FROM (
    SELECT
        'fx_rates' AS table_name,
        unnest(['currency', 'rate_to_eur', 'rate_to_eur', 'currency']) AS column_name,
        unnest(['not_null', 'not_null', 'positive', 'unique']) AS check_name,
        unnest([
            count(*) - count(currency),
            count(*) - count(rate_to_eur),
            count(*) FILTER (rate_to_eur <= 0),
            count(DISTINCT currency) FILTER (copies > 1)
        ]) AS failures
    FROM rates
    UNION ALL
    SELECT 'monthly_burn', 'year_month, category, type', 'unique', count(*)
    FROM (
        SELECT 1 FROM {{monthly_burn}}
        WHERE year_month IS NOT NULL AND type IS NOT NULL
        GROUP BY year_month, category, type
        HAVING count(*) > 1
    )
    UNION ALL
    SELECT 'budget_variance', 'year_month, category', 'unique', count(*)
    FROM (
        SELECT 1 FROM {{budget_variance}}
        WHERE year_month IS NOT NULL
        GROUP BY year_month, category
        HAVING count(*) > 1
    )
)
