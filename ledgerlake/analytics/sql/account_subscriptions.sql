SELECT
    account,
    merchant,
    median_eur::VARCHAR::DECIMAL(18, 2) AS estimated_monthly_cost_eur,
    min(date) AS first_seen,
    max(date) AS last_seen,
    count(DISTINCT year_month)::INTEGER AS occurrence_count
FROM {{steady_payer_charges}}
GROUP BY account, merchant, median_eur
HAVING occurrence_count >= 3
