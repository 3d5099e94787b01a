SELECT
    table_name, outcome[1] AS column_name, outcome[2] AS check_name, outcome[3] AS failures,
    outcome[3] = 0 AS passed
FROM (
    SELECT 'monthly_burn' AS table_name, unnest([
        ('year_month', 'not_null', count(*) - count(year_month)),
        ('category', 'not_null', count(*) - count(category)),
        ('type', 'not_null', count(*) - count(type)),
        ('total_eur', 'not_null', count(*) - count(total_eur)),
        ('ytd_total_eur', 'not_null', count(*) - count(ytd_total_eur)),
        ('type', 'accepted_values', count(*) FILTER (type NOT IN ('income', 'expense'))),
        ('total_eur', 'positive', count(*) FILTER (total_eur <= 0))
    ]) AS outcome
    FROM {{monthly_burn}}
    UNION ALL
    SELECT 'income_vs_expense', unnest([
        ('year_month', 'not_null', count(*) - count(year_month)),
        ('total_income_eur', 'not_null', count(*) - count(total_income_eur)),
        ('total_expense_eur', 'not_null', count(*) - count(total_expense_eur)),
        ('net_eur', 'not_null', count(*) - count(net_eur)),
        ('rolling_3m_avg_net_eur', 'not_null', count(*) - count(rolling_3m_avg_net_eur)),
        ('year_month', 'unique', count(DISTINCT year_month) FILTER (copies > 1))
    ])
    FROM (SELECT *, count(*) OVER (PARTITION BY year_month) AS copies FROM {{income_vs_expense}})
    UNION ALL
    SELECT 'budget_variance', unnest([
        ('year_month', 'not_null', count(*) - count(year_month)),
        ('category', 'not_null', count(*) - count(category)),
        ('actual_eur', 'not_null', count(*) - count(actual_eur))
    ])
    FROM {{budget_variance}}
    UNION ALL
    SELECT 'subscription_tracker', unnest([
        ('merchant', 'not_null', count(*) - count(merchant)),
        ('estimated_monthly_cost_eur', 'not_null', count(*) - count(estimated_monthly_cost_eur)),
        ('first_seen', 'not_null', count(*) - count(first_seen)),
        ('last_seen', 'not_null', count(*) - count(last_seen)),
        ('occurrence_count', 'not_null', count(*) - count(occurrence_count)),
        ('merchant', 'unique', count(DISTINCT merchant) FILTER (copies > 1)),
        ('estimated_monthly_cost_eur', 'positive',
            count(*) FILTER (estimated_monthly_cost_eur <= 0)),
        ('occurrence_count', 'at_least_3', count(*) FILTER (occurrence_count < 3))
    ])
    FROM (SELECT *, count(*) OVER (PARTITION BY merchant) AS copies FROM {{subscription_tracker}})
)
