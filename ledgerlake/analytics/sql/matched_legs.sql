-- All pairs of legs in which each is the other's only candidate, with their untrimmed ids.
WITH legs AS {{ledger}}
SELECT
    sent.transaction_id AS out_id,
    got.transaction_id AS in_id,
    sent.account AS from_account,
    got.account AS to_account,
    sent.date AS sent_on,
    got.date AS received_on,
    currency,
    amount,
    [sent.raw_id, got.raw_id] AS raw_ids
FROM (SELECT * FROM legs WHERE type = 'expense' AND category = 'Transfer Out') AS sent
JOIN (SELECT * FROM legs WHERE type = 'income' AND category = 'Transfer In') AS got
    USING (currency, amount, notes)
WHERE sent.account <> got.account AND got.date - sent.date BETWEEN 0 AND 3
QUALIFY count(*) OVER (PARTITION BY sent.raw_id) = 1 AND count(*) OVER (PARTITION BY got.raw_id) = 1
