SELECT category, monthly_budget_eur, fetched_at AS _ingested_at
FROM {{cleaned_budget_tab}}
QUALIFY fetched_at = max(fetched_at) OVER ()
