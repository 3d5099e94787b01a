SELECT
    row_number() OVER (ORDER BY estimated_monthly_cost_eur DESC, merchant) AS position,
    merchant,
    estimated_monthly_cost_eur AS monthly_cost_eur,
    occurrence_count AS months_seen,
    first_seen,
    last_seen
FROM {{subscription_tracker}}
