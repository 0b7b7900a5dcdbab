SELECT transaction_id, lag(transaction_id) OVER purchase AS previous_transaction_id, customer_id,
       merchant_id, amount, paid_at, epoch(paid_at - lag(paid_at) OVER purchase) AS gap_seconds
FROM $payments
WHERE status = 'completed'
WINDOW purchase AS (PARTITION BY customer_id, account_id, merchant_id, currency, amount
                    ORDER BY paid_at, transaction_id)
QUALIFY gap_seconds <= 120
