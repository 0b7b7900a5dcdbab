WITH located AS (
    SELECT *, translate(trim(customer_country, ' '),
                        'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS country
    FROM $payments
)
SELECT transaction_id, lag(transaction_id) OVER trail AS previous_transaction_id, customer_id,
       lag(country) OVER trail AS from_country, country AS to_country,
       epoch(paid_at - lag(paid_at) OVER trail) AS gap_seconds
FROM located
WHERE country != ''
WINDOW trail AS (PARTITION BY customer_id ORDER BY paid_at, transaction_id)
QUALIFY from_country != to_country AND gap_seconds <= 3600
