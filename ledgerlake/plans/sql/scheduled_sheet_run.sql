WITH bronze_transactions AS {{sheet_snapshot_ingest}},
bronze_budgets AS {{budget_snapshot_overwrite}}
SELECT * FROM {{first_refresh}}
