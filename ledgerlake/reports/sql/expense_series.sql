SELECT year_month, category, total_eur
FROM {{monthly_burn}}
WHERE type = 'expense'
