-- The rows of sheet_transactions with their cleaned fields and the first rule that they break.
WITH stripped AS (
    SELECT
        *,
        regexp_replace(
            regexp_replace(
                ifnull(COLUMNS(
                    '^(transaction_id|date|merchant|currency|type|category|account|notes)$'
                ), ''),
                '^[\t-\r\x1c-\x1f\x{85}\pZ]+|[\t-\r\x1c-\x1f\x{85}\pZ]+$', '', 'g'
            ),
            '[\x00-\x1f\x7f]', '', 'g'
        ) AS "clean_\1"
    FROM sheet_transactions
)
SELECT
    *,
    CASE
        WHEN clean_transaction_id = '' THEN 'empty_id'
        WHEN upper(clean_currency) NOT IN ('EUR', 'USD', 'INR') THEN 'invalid_currency'
        WHEN lower(clean_type) NOT IN ('income', 'expense') THEN 'invalid_type'
        WHEN (
            regexp_full_match(amount, '[\s\v]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\s\v]*')
            AND try_cast(amount AS DECIMAL(18, 2)) > 0
        ) IS NOT TRUE THEN 'invalid_amount'
        WHEN (
            regexp_full_match(date, '\d{4}-\d{1,2}-\d{1,2}')
            AND try_cast(date AS DATE) >= DATE '0001-01-01'
        ) IS NOT TRUE THEN 'invalid_date'
    END AS reason,
    CASE reason
        WHEN 'empty_id' THEN transaction_id
        WHEN 'invalid_currency' THEN currency
        WHEN 'invalid_type' THEN type
        WHEN 'invalid_amount' THEN amount
        WHEN 'invalid_date' THEN date
    END AS bad_value
FROM stripped
