SELECT * EXCLUDE (outcome)
FROM {{sendings}}
QUALIFY outcome <> 'unchanged'
    OR _ingested_at = max(_ingested_at) OVER (PARTITION BY transaction_id)
