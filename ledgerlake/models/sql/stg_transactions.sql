SELECT * EXCLUDE (raw_id, year_month)
FROM {{ledger}}
