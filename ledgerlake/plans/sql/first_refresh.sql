-- The state of each table after a gated refresh of a warehouse that had no Gold.
WITH amounts AS (
    SELECT 'stg_transactions' AS table_name, amount_eur::DECIMAL(28, 4) AS eur FROM {{ledger}}
    UNION ALL SELECT 'stg_budgets', monthly_budget_eur FROM {{stg_budgets}}
    UNION ALL SELECT 'monthly_burn', total_eur FROM {{monthly_burn}}
    UNION ALL SELECT 'income_vs_expense', net_eur FROM {{income_vs_expense}}
    UNION ALL SELECT 'budget_variance', variance_eur FROM {{budget_variance}}
    UNION ALL SELECT 'subscription_tracker', estimated_monthly_cost_eur
        FROM {{subscription_tracker}}
),
totals AS (SELECT table_name, count(*) AS size, sum(eur) AS eur FROM amounts GROUP BY table_name),
built AS (
    SELECT
        unnest([
            'stg_transactions', 'stg_budgets',
            'monthly_burn', 'income_vs_expense', 'budget_variance', 'subscription_tracker'
        ]) AS table_name,
        (SELECT count(*) FROM {{silver_checks}} WHERE NOT passed)::INTEGER AS failed_checks
)
SELECT
    table_name,
    CASE WHEN failed_checks = 0 OR table_name LIKE 'stg%' THEN 'written' ELSE 'absent'
    END AS status,
    CASE WHEN status = 'written' THEN coalesce(size, 0) END AS row_count,
    CASE WHEN status = 'written' THEN coalesce(eur, 0)::DECIMAL(28, 4) END AS control_total,
    failed_checks
FROM built
LEFT JOIN totals USING (table_name)
