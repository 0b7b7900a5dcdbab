-- The customers with confirmed fraud.
SELECT DISTINCT customer_id
FROM raw_transactions
WHERE transaction_id IN (SELECT transaction_id FROM chargebacks WHERE reason = 'fraud')
