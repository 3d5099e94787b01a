-- Every typed log row, and whether it fails a check that a row can fail on its own.
SELECT
    *,
    (
        date IS NOT NULL AND merchant IS NOT NULL AND amount > 0 AND amount_eur > 0
        AND currency IN ('EUR', 'USD', 'INR') AND type IN ('income', 'expense')
        AND _source IN ('google_sheets', 'csv_upload')
    ) IS NOT TRUE AS faulty
FROM {{typed_log}}
