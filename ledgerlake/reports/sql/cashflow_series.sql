SELECT
    year_month,
    unnest(['Income', 'Expense', 'Net']) AS metric,
    unnest([total_income_eur, total_expense_eur, net_eur]) AS eur
FROM {{income_vs_expense}}
