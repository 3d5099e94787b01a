SELECT transaction_id, merchant, date, amount_eur, median_eur, in_band
FROM {{merchant_charges}}
WHERE merchant IN (SELECT merchant FROM {{subscription_tracker}})
